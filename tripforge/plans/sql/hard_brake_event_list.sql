SELECT busId, eventId, eventTime, lat, lon AS long, gForce FROM valid WHERE gForce < -0.5
