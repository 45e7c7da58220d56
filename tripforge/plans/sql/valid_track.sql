-- Valid telemetry events in track order with legs to the next event and the
-- speed after filling. Bodies that follow select from: stamped (every row with
-- event_ts), valid, track (seq, next fields), legs, filled (speed_f).
norm AS (
  SELECT dongleId, driverId, busId, driverPhoneId, eventTime,
         CASE WHEN isfinite(lat) THEN lat END AS lat,
         CASE WHEN isfinite("long") THEN "long" END AS lon,
         eventId, eventType,
         CASE WHEN isfinite(speed) THEN speed END AS speed,
         CASE WHEN isfinite(heading) THEN heading END AS heading,
         CASE WHEN isfinite(fuel) THEN fuel END AS fuel,
         CASE WHEN isfinite(mileage) THEN mileage END AS mileage,
         CASE WHEN isfinite(battery) THEN battery END AS battery,
         CASE WHEN isfinite(gForce) THEN gForce END AS gForce,
         CASE WHEN isfinite(speedChange) THEN speedChange END AS speedChange
  FROM telemetry
),
timed AS (
  SELECT *,
    regexp_extract(eventTime, '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?$',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS g,
    coalesce(regexp_full_match(eventTime, '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?$'), false) AS iso_ok
  FROM norm
),
zoned AS (
  SELECT *,
    CASE WHEN g.z IN ('', 'Z') THEN 0
         ELSE (CASE WHEN substr(g.z, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (try_cast(substr(replace(g.z, ':', ''), 2, 2) AS BIGINT) * 3600
                 + try_cast(substr(replace(g.z, ':', ''), 4, 2) AS BIGINT) * 60) END AS off_s,
    g.z IN ('', 'Z') OR (try_cast(substr(replace(g.z, ':', ''), 2, 2) AS INT) <= 18
                         AND try_cast(substr(replace(g.z, ':', ''), 4, 2) AS INT) <= 59) AS zone_ok,
    coalesce(try_cast(nullif(g.s, '') AS INT), 0) AS sec
  FROM timed
),
stamped AS (
  SELECT * EXCLUDE (g, iso_ok, off_s, zone_ok, sec),
    CASE WHEN iso_ok AND zone_ok AND sec < 60 THEN
      make_timestamp(epoch_us(try(make_timestamp(try_cast(g.y AS BIGINT), try_cast(g.mo AS BIGINT), try_cast(g.d AS BIGINT),
                                                 coalesce(try_cast(nullif(g.h, '') AS BIGINT), 0),
                                                 coalesce(try_cast(nullif(g.mi, '') AS BIGINT), 0), sec::DOUBLE)))
                     + try_cast(rpad(substr(g.f, 1, 6), 6, '0') AS BIGINT) - off_s * 1000000)
    END AS event_ts
  FROM zoned
),
valid AS (
  SELECT * FROM stamped
  WHERE busId IS NOT NULL AND NOT regexp_full_match(busId, '\s*')
    AND event_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
breaks AS (
  SELECT *,
    row_number() OVER o AS seq,
    CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER o) > 1800000000 THEN 1 ELSE 0 END AS starts_trip
  FROM valid
  WINDOW o AS (PARTITION BY busId ORDER BY event_ts NULLS FIRST, eventId NULLS FIRST, eventTime NULLS FIRST,
               dongleId NULLS FIRST, driverId NULLS FIRST, driverPhoneId NULLS FIRST, eventType NULLS FIRST,
               lat NULLS FIRST, lon NULLS FIRST, speed NULLS FIRST, heading NULLS FIRST, fuel NULLS FIRST,
               mileage NULLS FIRST, battery NULLS FIRST, gForce NULLS FIRST, speedChange NULLS FIRST)
),
tripped AS (
  SELECT *, 1 + sum(starts_trip) OVER (PARTITION BY busId ORDER BY seq ROWS UNBOUNDED PRECEDING) AS trip_no FROM breaks
),
track AS (
  SELECT *,
    lead(event_ts) OVER n AS n_ts, lead(lat) OVER n AS n_lat, lead(lon) OVER n AS n_lon, lead(eventId) OVER n AS n_id
  FROM tripped
  WINDOW n AS (PARTITION BY busId{trip_key} ORDER BY seq)
),
legs AS (
  SELECT *,
    2 * 6378100.0 * asin(sqrt(CASE WHEN hv > 1 THEN 1.0 ELSE hv END)) AS leg_m,
    (epoch_us(n_ts) // 1000 - epoch_us(event_ts) // 1000) / 1000.0 AS leg_s
  FROM (SELECT *,
          pow(sin((radians(n_lat) - radians(lat)) / 2), 2)
          + cos(radians(lat)) * cos(radians(n_lat)) * pow(sin((radians(n_lon) - radians(lon)) / 2), 2) AS hv
        FROM track)
),
filled AS (
  SELECT *, CASE WHEN leg_s <> 0 THEN leg_m / leg_s * 3.6 END AS leg_kph,
         coalesce(speed, CASE WHEN leg_s <> 0 THEN leg_m / leg_s * 3.6 END) AS speed_f
  FROM legs
)
