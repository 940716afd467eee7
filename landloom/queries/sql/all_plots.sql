-- Both datasets, with null for every missing number.
SELECT dataset, id, codigo_municipio, x, y,
    if(isfinite(COLUMNS('^(lon|lat|q_.*|area|geom_.*|contructionyear|maxbuildingfloor)$')),
        COLUMNS('^(lon|lat|q_.*|area|geom_.*|contructionyear|maxbuildingfloor)$'), NULL),
    cadastralqualityid, clase
FROM (
    SELECT 'train' AS dataset, * FROM plots
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM new_plots)
