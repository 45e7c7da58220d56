SELECT busId, seq, eventTime AS time, speed_f AS speed FROM filled WHERE speed_f IS NOT NULL
