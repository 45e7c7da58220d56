SELECT busId, first(dongleId ORDER BY seq) AS dongleId, first(driverId ORDER BY seq) AS driverId,
       first(driverPhoneId ORDER BY seq) AS driverPhoneId
FROM filled GROUP BY busId
