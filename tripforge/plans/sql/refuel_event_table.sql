SELECT busId, n_t AS refuel_time, fuel AS fuel_before, n_f AS fuel_after, n_f - fuel AS added
FROM (SELECT *, lead(eventTime) OVER o AS n_t, lead(fuel) OVER o AS n_f FROM breaks WHERE fuel IS NOT NULL
      WINDOW o AS (PARTITION BY busId ORDER BY seq))
WHERE n_f - fuel >= 10
