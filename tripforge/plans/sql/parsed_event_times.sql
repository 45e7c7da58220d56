SELECT eventId, eventTime, event_ts FROM stamped
