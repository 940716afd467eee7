-- Every distinct delivered line with its status and its fields, of which absent ones are null.
WITH split AS (
    SELECT DISTINCT *,
        [nullif(nullif(trim(f, E' \t\r\n'), ''), 'NA') FOR f IN split(line_text, '|')] AS fields
    FROM plot_lines)
SELECT *, CASE
    WHEN coalesce(trim(line_text, E' \t\r\n'), '') = '' THEN 'blank'
    WHEN fields[1] = 'ID' THEN 'header'
    WHEN len(fields) != if(file_kind = 'train', 56, 55) THEN 'field_count'
    WHEN fields[1] IS NOT NULL
        AND regexp_full_match(fields[2], '[+-]?[0-9]{1,18}')
        AND regexp_full_match(fields[3], '[+-]?[0-9]{1,18}')
        AND list_bool_and([
            f IS NULL OR regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
            FOR f IN fields[4:54]])
        AND (file_kind != 'train' OR fields[56] IS NOT NULL) THEN 'ok'
    ELSE 'bad_field'
END AS status
FROM split
