SELECT busId, count(*) AS n_trips, sum(d) AS total_s, max(d) AS max_s FROM (
  SELECT busId, trip_no, (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS d
  FROM tripped GROUP BY busId, trip_no)
GROUP BY busId
