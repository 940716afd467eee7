SELECT id, quality, quality IS NULL AND coalesce(cadastralqualityid, 'nan') != 'nan' AS is_unknown
FROM {graded_plots}
WHERE dataset = 'train'
