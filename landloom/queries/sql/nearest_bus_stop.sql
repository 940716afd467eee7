SELECT id, min((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2) AS bus_dist2, sqrt(bus_dist2) AS bus_dist
FROM {labelled_plots} p LEFT JOIN {load_bus_stops} s ON true
GROUP BY id
