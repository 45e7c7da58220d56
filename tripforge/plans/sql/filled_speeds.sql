SELECT busId, eventId, eventTime, event_ts, speed_f AS speed, (speed IS NULL AND speed_f IS NOT NULL) AS imputed FROM filled
