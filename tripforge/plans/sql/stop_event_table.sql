SELECT busId, seq, eventTime, lat, lon AS long FROM filled WHERE speed_f = 0
