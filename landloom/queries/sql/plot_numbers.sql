SELECT * EXCLUDE (codigo_municipio, lon, lat, cadastralqualityid, clase)
    REPLACE (x::DOUBLE AS x, y::DOUBLE AS y)
FROM {all_plots}
