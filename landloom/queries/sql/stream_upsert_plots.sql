SELECT * EXCLUDE (versions) FROM {upsert_plot_deliveries}
