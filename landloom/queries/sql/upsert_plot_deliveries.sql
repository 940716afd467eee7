SELECT id, file_name, line_no, file_kind, exported_at, x, y, area, clase,
    count(*) OVER (PARTITION BY id) AS versions
FROM {well_formed_lines}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1
