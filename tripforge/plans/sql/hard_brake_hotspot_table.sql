SELECT floor(lat * 100) / 100 AS cell_lat, floor(lon * 100) / 100 AS cell_long, count(*) AS n_brakes,
       count(DISTINCT busId) AS n_buses
FROM valid WHERE gForce < -0.5 GROUP BY 1, 2
