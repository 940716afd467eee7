SELECT dataset, id,
    (COLUMNS('mean_(.*)') - min(if(dataset = 'train', COLUMNS('mean_(.*)'), NULL)) OVER ())
    / coalesce(nullif(
        max(if(dataset = 'train', COLUMNS('mean_(.*)'), NULL)) OVER ()
        - min(if(dataset = 'train', COLUMNS('mean_(.*)'), NULL)) OVER (), 0), 1) AS '\1'
FROM {band_means}
