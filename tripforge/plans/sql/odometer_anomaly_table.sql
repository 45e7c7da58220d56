SELECT busId, eventId AS from_event_id, n_id AS to_event_id, mileage AS from_mileage, n_m AS to_mileage,
       mileage - n_m AS drop_km
FROM (SELECT *, lead(eventId) OVER o AS n_id, lead(mileage) OVER o AS n_m FROM breaks WHERE mileage IS NOT NULL
      WINDOW o AS (PARTITION BY busId ORDER BY seq))
WHERE n_m < mileage
