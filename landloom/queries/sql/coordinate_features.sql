SELECT dataset, id,
    sqrt((lat - 40.418460) ** 2 + (lon + 3.706529) ** 2) AS dist_eucl,
    (lat - 40.418460) + (lon + 3.706529) AS dist_taxi,
    cos(x) * cos(y) AS geo_x, cos(x) * sin(y) AS geo_y, sin(x) AS geo_z,
    ox - (y - oy) AS x_rot_90, oy + (x - ox) AS y_rot_90,
    2 * ox - x AS x_rot_180, 2 * oy - y AS y_rot_180,
    x::DOUBLE * x AS x_sq, y::DOUBLE * y AS y_sq, x::DOUBLE * y AS xy
FROM {all_plots}, (SELECT avg(x) AS ox, avg(y) AS oy FROM plots)
