SELECT busId, count(*) AS n_pairs, avg(abs(leg_kph - speed)) AS mean_abs_error_kph, avg(leg_kph - speed) AS mean_error_kph
FROM filled WHERE speed IS NOT NULL AND leg_s > 0 GROUP BY busId
