SELECT id, label_code,
    (sum(label_code) OVER town - label_code + avg(label_code) OVER ())
        / row_number() OVER town AS municipio_enc,
    (sum(label_code) OVER grade - label_code + avg(label_code) OVER ())
        / row_number() OVER grade AS grade_enc
FROM {labelled_plots}
WINDOW town AS (PARTITION BY codigo_municipio ORDER BY id),
    grade AS (PARTITION BY cadastralqualityid ORDER BY id)
