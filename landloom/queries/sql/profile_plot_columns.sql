WITH numbers AS (
    SELECT dataset,
        COLUMNS(* EXCLUDE (dataset, id, codigo_municipio, cadastralqualityid, clase))::DOUBLE
    FROM (
        SELECT 'train' AS dataset, * FROM plots
        UNION ALL BY NAME SELECT 'test' AS dataset, * FROM new_plots)),
listed AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS v
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (dataset)))))
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(raw) AS null_count,
    count(raw) - count(v) AS nonfinite_count, count(*) - count(v) > 20 AS is_sparse,
    avg(v) AS mean_val, stddev_pop(v) AS std_val, min(v) AS min_val, max(v) AS max_val
FROM listed
GROUP BY ALL
