SELECT busId, seq, eventId AS from_event_id, n_id AS to_event_id, leg_m AS distance_m, leg_s AS elapsed_s,
       leg_kph AS implied_kph
FROM filled WHERE n_ts IS NOT NULL AND (leg_kph > 150 OR (leg_s = 0 AND leg_m > 0))
