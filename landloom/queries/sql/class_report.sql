WITH known AS (SELECT * FROM predictions WHERE clase IS NOT NULL),
classes AS (
    SELECT run_name, clase FROM known
    UNION SELECT run_name, predicted FROM known WHERE predicted IS NOT NULL
),
counted AS (
    SELECT run_name, c.clase,
        count(*) FILTER (k.clase = c.clase) AS true_count,
        count(*) FILTER (k.predicted = c.clase) AS predicted_count,
        count(*) FILTER (k.clase = c.clase AND k.predicted = c.clase) AS correct_count,
        coalesce(correct_count / nullif(predicted_count, 0), 0) AS p,
        coalesce(correct_count / nullif(true_count, 0), 0) AS r
    FROM classes c JOIN known k USING (run_name)
    GROUP BY run_name, c.clase
)
SELECT * EXCLUDE (p, r), p AS class_precision, r AS class_recall,
    coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
    coalesce(1.25 * p * r / nullif(0.25 * p + r, 0), 0) AS f05,
    coalesce(5 * p * r / nullif(4 * p + r, 0), 0) AS f2
FROM counted
