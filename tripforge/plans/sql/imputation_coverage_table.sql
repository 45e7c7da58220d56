SELECT busId, count(*) AS n_events, count(speed) AS reported,
       count(*) FILTER (WHERE speed IS NULL AND speed_f IS NOT NULL) AS imputed,
       count(*) FILTER (WHERE speed_f IS NULL) AS still_missing
FROM filled GROUP BY busId
