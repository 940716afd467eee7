SELECT file_name, line_no, status, f[1] AS id, f[2]::BIGINT AS x, f[3]::BIGINT AS y,
    f[4]::DOUBLE AS q_r_4_0_0, f[47]::DOUBLE AS q_nir_8_1_0, f[48]::DOUBLE AS area,
    f[53]::DOUBLE AS contructionyear, f[54]::DOUBLE AS maxbuildingfloor,
    f[55] AS cadastralqualityid, f[56] AS clase, (51 - list_count(f[4:54]))::INT AS absent_measures
FROM (SELECT *, if(status = 'ok', fields, NULL) AS f FROM {delivered_lines})
