SELECT *, (dense_rank() OVER (ORDER BY clase) - 1)::INT AS label_code
FROM {all_plots}
WHERE dataset = 'train'
