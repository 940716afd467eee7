SELECT dataset, id,
    (COLUMNS(* EXCLUDE (dataset, id))
        - avg(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, id)), NULL)) OVER ())
    / coalesce(nullif(
        stddev_pop(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, id)), NULL)) OVER (), 0), 1)
FROM {plot_numbers}
