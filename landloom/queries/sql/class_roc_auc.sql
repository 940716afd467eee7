WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, scored ORDER BY score)
        + (count(*) OVER (PARTITION BY run_name, scored, score) - 1) / 2 AS middle_rank
    FROM {class_probabilities}
)
SELECT run_name, scored AS clase,
    count(*) FILTER (truth = scored) AS positives,
    count(*) FILTER (truth != scored) AS negatives,
    (sum(middle_rank) FILTER (truth = scored) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY run_name, scored
