SELECT id, coalesce(codigo_municipio::VARCHAR, 'codigo_municipio_Ausente') AS codigo_municipio,
    coalesce(COLUMNS('^(q_.*|area|geom_.*|contructionyear)$'), 0), maxbuildingfloor,
    coalesce(cadastralqualityid, 'cadastralqualityid_Ausente') AS cadastralqualityid
FROM {labelled_plots}
