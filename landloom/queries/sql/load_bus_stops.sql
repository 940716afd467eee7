WITH pairs AS (
    SELECT DISTINCT feed, subj, pred, obj,
        regexp_split_to_array(trim(obj, E' \t\r\n'), '[ \t\r\n]+') AS tokens
    FROM bus_triples
    WHERE is_literal)
SELECT feed, subj, pred, obj,
    try_cast(tokens[2] AS DOUBLE) AS lon, try_cast(tokens[1] AS DOUBLE) AS lat
FROM pairs
WHERE len(tokens) = 2 AND isfinite(lon) AND isfinite(lat) AND list_bool_and(
    [regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') FOR t IN tokens])
