SELECT busId, seq, eventId AS from_event_id, n_id AS to_event_id, event_ts AS from_ts, n_ts AS to_ts,
       lat AS from_lat, lon AS from_lon, n_lat AS to_lat, n_lon AS to_lon
FROM filled WHERE n_ts IS NOT NULL
