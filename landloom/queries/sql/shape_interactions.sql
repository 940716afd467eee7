SELECT id, if(isfinite(COLUMNS('geom')), COLUMNS('geom'), NULL)
FROM (
    SELECT id,
        geom_r1 * geom_r2 AS geom_r1_x_geom_r2, geom_r1 * geom_r3 AS geom_r1_x_geom_r3,
        geom_r1 * geom_r4 AS geom_r1_x_geom_r4, geom_r2 * geom_r3 AS geom_r2_x_geom_r3,
        geom_r2 * geom_r4 AS geom_r2_x_geom_r4, geom_r3 * geom_r4 AS geom_r3_x_geom_r4,
        COLUMNS('^geom_r.$') * area AS '\0_x_area', COLUMNS('^geom_r.$') ** 2 AS '\0_sq'
    FROM plots)
