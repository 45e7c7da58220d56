SELECT busId, seq, eventId, eventTime, event_ts FROM filled
