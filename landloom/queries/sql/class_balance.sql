SELECT clase, label_code, count(*) AS plot_count,
    count(*) / sum(count(*)) OVER () AS class_share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM {labelled_plots}
GROUP BY clase, label_code
