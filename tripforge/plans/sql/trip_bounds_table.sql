SELECT busId, first(eventTime ORDER BY seq) AS tripStartTime, last(eventTime ORDER BY seq) AS tripEndTime
FROM filled GROUP BY busId
