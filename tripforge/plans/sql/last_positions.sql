SELECT busId, last(eventTime ORDER BY seq) AS eventTime, last(event_ts ORDER BY seq) AS event_ts,
       last(lat ORDER BY seq) AS lat, last(lon ORDER BY seq) AS long, last(speed ORDER BY seq) AS speed,
       last(fuel ORDER BY seq) AS fuel, last(dongleId ORDER BY seq) AS dongleId, last(driverId ORDER BY seq) AS driverId
FROM filled GROUP BY busId
