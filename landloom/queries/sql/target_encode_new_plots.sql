WITH labelled AS {labelled_plots}
SELECT id,
    (SELECT (coalesce(sum(label_code), 0) + prior) / (count(*) + 1) FROM labelled l
        WHERE l.codigo_municipio IS NOT DISTINCT FROM n.codigo_municipio) AS municipio_enc,
    (SELECT (coalesce(sum(label_code), 0) + prior) / (count(*) + 1) FROM labelled l
        WHERE l.cadastralqualityid IS NOT DISTINCT FROM n.cadastralqualityid) AS grade_enc
FROM new_plots n, (SELECT avg(label_code) AS prior FROM labelled)
