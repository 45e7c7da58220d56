SELECT busId, eventId, event_ts, trip_no::INT AS trip_no FROM filled
