SELECT driverId, count(*) AS n_events, count(DISTINCT busId) AS n_buses,
       count(*) FILTER (WHERE gForce < -0.5) AS hard_brakes,
       count(*) FILTER (WHERE speed_f > 80) AS over_limit,
       (count(*) FILTER (WHERE speed_f > 80))::DOUBLE / nullif(count(speed_f), 0) AS over_limit_share
FROM filled GROUP BY driverId
