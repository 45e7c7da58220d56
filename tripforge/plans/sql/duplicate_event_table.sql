SELECT eventId, count(*) AS copies,
       count(DISTINCT (dongleId, driverId, busId, driverPhoneId, eventTime, lat, "long", eventId, eventType, speed,
                       heading, fuel, mileage, battery, gForce, speedChange)) AS distinct_versions,
       count(DISTINCT (dongleId, driverId, busId, driverPhoneId, eventTime, lat, "long", eventId, eventType, speed,
                       heading, fuel, mileage, battery, gForce, speedChange)) = 1 AS identical
FROM telemetry WHERE eventId IS NOT NULL GROUP BY eventId HAVING count(*) > 1
