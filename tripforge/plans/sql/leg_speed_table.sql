SELECT busId, seq, leg_m AS distance_m, leg_s AS elapsed_s, leg_kph AS speed_kph FROM filled WHERE n_ts IS NOT NULL
