SELECT run_name, sum(true_count)::BIGINT AS scored_rows,
    sum(correct_count) / sum(true_count) AS accuracy,
    avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall,
    avg(f1) AS macro_f1, avg(f05) AS macro_f05, avg(f2) AS macro_f2
FROM {class_report}
GROUP BY run_name
