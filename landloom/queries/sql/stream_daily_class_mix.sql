SELECT *, line_count / sum(line_count) OVER (PARTITION BY export_day) AS class_share
FROM (
    SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, clase, count(*) AS line_count
    FROM {well_formed_lines}
    WHERE file_kind = 'train'
    GROUP BY ALL)
