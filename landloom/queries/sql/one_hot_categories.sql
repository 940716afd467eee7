WITH named AS (
    SELECT dataset, id, column_name,
        column_name || '_' || coalesce(value, 'Ausente') AS indicator_name
    FROM {plot_categories}),
numbered AS (
    SELECT indicator_name, row_number() OVER (ORDER BY indicator_name) - 1 AS indicator_no
    FROM (SELECT DISTINCT indicator_name FROM named WHERE dataset = 'train'))
SELECT named.*, indicator_no
FROM named LEFT JOIN numbered USING (indicator_name)
