SELECT busId, tripStartTime, n_dongles, n_drivers FROM (
  SELECT busId, first(eventTime ORDER BY seq) AS tripStartTime, count(DISTINCT dongleId) AS n_dongles,
         count(DISTINCT driverId) AS n_drivers
  FROM tripped GROUP BY busId, trip_no)
WHERE n_dongles > 1 OR n_drivers > 1
