SELECT eventId, busId, eventTime, event_ts, reasons,
       list_has_any(reasons, ['missing_bus', 'bad_time', 'missing_position']) AS rejected,
       len(reasons) > 0 AS strict_rejected
FROM (
  SELECT *, list_filter([
      CASE WHEN busId IS NULL OR regexp_full_match(busId, '\s*') THEN 'missing_bus' END,
      CASE WHEN event_ts IS NULL THEN 'bad_time' END,
      CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_position' END,
      CASE WHEN driverId IS NULL OR regexp_full_match(driverId, '\s*') THEN 'missing_driver' END,
      CASE WHEN eventId IS NULL OR regexp_full_match(eventId, '\s*') THEN 'missing_event_id' END,
      CASE WHEN eventType IS DISTINCT FROM 'location' THEN 'other_type' END], lambda r: r IS NOT NULL) AS reasons
  FROM stamped)
