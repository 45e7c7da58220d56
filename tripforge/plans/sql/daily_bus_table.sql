SELECT busId, CAST(event_ts AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE gForce < -0.5) AS hard_brakes,
       count(*) FILTER (WHERE speed_f > 80) AS over_limit,
       count(*) FILTER (WHERE speed_f = 0) AS stops,
       max(fuel) - min(fuel) AS fuel_consumed,
       last(mileage ORDER BY seq) FILTER (WHERE mileage IS NOT NULL)
         - first(mileage ORDER BY seq) FILTER (WHERE mileage IS NOT NULL) AS distance_km
FROM filled GROUP BY busId, CAST(event_ts AS DATE)
