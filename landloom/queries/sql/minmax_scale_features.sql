SELECT dataset, id,
    (COLUMNS(* EXCLUDE (dataset, id))
        - min(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, id)), NULL)) OVER ())
    / coalesce(nullif(
        max(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, id)), NULL)) OVER ()
        - min(if(dataset = 'train', COLUMNS(* EXCLUDE (dataset, id)), NULL)) OVER (), 0), 1)
FROM {plot_numbers}
