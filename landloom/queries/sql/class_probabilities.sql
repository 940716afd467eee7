SELECT run_name, clase AS truth, unnest(probabilities) AS score,
    unnest(['AGRICULTURE', 'INDUSTRIAL', 'OFFICE', 'OTHER', 'PUBLIC', 'RESIDENTIAL', 'RETAIL'])
        AS scored
FROM predictions
WHERE clase IS NOT NULL AND len(probabilities) = 7
    AND len([p FOR p IN probabilities IF isfinite(p)]) = 7
