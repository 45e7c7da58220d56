SELECT first(dongleId ORDER BY seq) AS dongleId, first(driverId ORDER BY seq) AS driverId, busId,
       first(driverPhoneId ORDER BY seq) AS driverPhoneId,
       first(eventTime ORDER BY seq) AS tripStartTime, last(eventTime ORDER BY seq) AS tripEndTime,
       count(*) FILTER (WHERE gForce < -0.5) AS hardBrakes,
       list_transform(list_filter(list({'time': eventTime, 'speed': speed_f} ORDER BY seq), lambda x: x.speed IS NOT NULL),
                      lambda x: {'time': x.time, 'speed': x.speed}) AS speeding,
       list_transform(list_filter(list({'lat': lat, 'long': lon, 'speed': speed_f} ORDER BY seq), lambda x: x.speed = 0),
                      lambda x: {'lat': x.lat, 'long': x.long}) AS busStops,
       max(fuel) - min(fuel) AS fuelConsumed,
       CASE WHEN first(mileage ORDER BY seq) IS NULL AND last(mileage ORDER BY seq) IS NULL THEN NULL
            WHEN first(mileage ORDER BY seq) IS NULL OR last(mileage ORDER BY seq) IS NULL THEN 0.0
            ELSE last(mileage ORDER BY seq) - first(mileage ORDER BY seq) END AS distanceCovered
FROM filled
GROUP BY busId{trip_key}
