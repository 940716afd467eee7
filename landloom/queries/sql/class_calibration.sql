SELECT run_name, scored AS clase, least(greatest(floor(score * 10), 0), 9)::INTEGER AS band_no,
    count(*) AS scored_rows, avg(score) AS mean_probability,
    count(*) FILTER (truth = scored) / count(*) AS true_share
FROM {class_probabilities}
GROUP BY ALL
