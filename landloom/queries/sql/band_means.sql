SELECT dataset, id,
    list_avg([*COLUMNS('^q_r_')]) AS mean_r, list_avg([*COLUMNS('^q_g_')]) AS mean_g,
    list_avg([*COLUMNS('^q_b_')]) AS mean_b, list_avg([*COLUMNS('^q_nir_')]) AS mean_nir
FROM {all_plots}
