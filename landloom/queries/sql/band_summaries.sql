SELECT id, mean_r, mean_g, mean_b, mean_nir,
    q_r_4_0_9 - q_r_4_0_1 AS spread_r, q_g_3_0_9 - q_g_3_0_1 AS spread_g,
    q_b_2_0_9 - q_b_2_0_1 AS spread_b, q_nir_8_0_9 - q_nir_8_0_1 AS spread_nir
FROM {labelled_plots} JOIN {band_means} USING (dataset, id)
