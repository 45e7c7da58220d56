SELECT busId, list_transform(list_filter(list({'lat': lat, 'long': lon, 'speed': speed_f} ORDER BY seq),
                                         lambda x: x.speed = 0),
                             lambda x: {'lat': x.lat, 'long': x.long}) AS busStops
FROM filled GROUP BY busId
