WITH measures AS (
    SELECT * EXCLUDE (codigo_municipio, x, y, lon, lat, cadastralqualityid, clase)
    FROM {graded_plots}),
filled AS (
    SELECT dataset, id,
        coalesce(
            COLUMNS(* EXCLUDE (dataset, id)),
            avg(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, id)), NULL)) OVER ()),
        (52 - list_count([*COLUMNS(* EXCLUDE (dataset, id))]))::INT AS imputed
    FROM measures)
SELECT * REPLACE (
    if(maxbuildingfloor < 0, 0, if(maxbuildingfloor > 25, 25, maxbuildingfloor)) AS maxbuildingfloor)
FROM filled
