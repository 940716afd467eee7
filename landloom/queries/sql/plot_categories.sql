SELECT dataset, id, 'cadastralqualityid' AS column_name, cadastralqualityid AS value
FROM {all_plots}
UNION ALL
SELECT dataset, id, 'codigo_municipio', codigo_municipio::VARCHAR
FROM {all_plots}
