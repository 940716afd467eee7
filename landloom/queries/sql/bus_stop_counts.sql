SELECT id, count(s.lon) AS bus_stops
FROM {labelled_plots} p LEFT JOIN {load_bus_stops} s
    ON abs(p.lon - s.lon) <= 2 / 85 AND abs(p.lat - s.lat) <= 2 / 111
GROUP BY id
