SELECT column_name, coalesce(value, 'nan') AS category,
    count(*) FILTER (dataset = 'train') AS train_rows,
    count(*) FILTER (dataset = 'test') AS test_rows
FROM {plot_categories}
GROUP BY ALL
