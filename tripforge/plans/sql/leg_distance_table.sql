SELECT busId, seq, eventId AS from_event_id, n_id AS to_event_id, leg_m AS distance_m FROM filled WHERE n_ts IS NOT NULL
