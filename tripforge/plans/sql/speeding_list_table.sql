SELECT busId, s AS speeding, len(s) AS speedingCount FROM (
  SELECT busId, list_transform(list_filter(list({'time': eventTime, 'speed': speed_f} ORDER BY seq),
                                           lambda x: x.speed IS NOT NULL),
                               lambda x: {'time': x.time, 'speed': x.speed}) AS s
  FROM filled GROUP BY busId)
