SELECT file_name, line_no, file_kind, exported_at, fields[1] AS id,
    try_cast(fields[2] AS BIGINT) AS x, try_cast(fields[3] AS BIGINT) AS y,
    try_cast(fields[48] AS DOUBLE) AS area, fields[56] AS clase
FROM {delivered_lines}
WHERE status = 'ok'
