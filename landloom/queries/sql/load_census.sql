WITH first_rows AS (
    SELECT * EXCLUDE (codigo_municipio)
        REPLACE (replace(renta_media_por_hogar, ',', '') AS renta_media_por_hogar),
        count(*) OVER (PARTITION BY codigo_postal) AS sheet_rows
    FROM census
    WHERE codigo_postal IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY codigo_postal)),
spelled AS (
    SELECT codigo_postal, row_no, try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (codigo_postal, row_no, sheet_rows))::VARCHAR,
        '^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1) AS DOUBLE),
        sheet_rows
    FROM first_rows),
figures AS (
    SELECT codigo_postal, row_no,
        nullif(nullif(COLUMNS(* EXCLUDE (codigo_postal, row_no, sheet_rows)), 'inf'), '-inf'),
        sheet_rows
    FROM spelled)
SELECT *, list_count([*COLUMNS(* EXCLUDE (codigo_postal, row_no, sheet_rows))]) = 13 AS complete
FROM figures
