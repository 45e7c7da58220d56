"""Small hand-made telemetry with one trap per trip rule (all values invented for tests)."""

from tripforge.schema import TELEMETRY_SCHEMA

_COLS = [f.name for f in TELEMETRY_SCHEMA.fields]


def event(bus, eid, time, lat, speed=None, fuel=None, mileage=None, g=None, phone=None, driver=None, **extra):
    row = dict.fromkeys(_COLS)
    row.update(dongleId=f"g-{bus}", driverId=driver, busId=bus, driverPhoneId=phone,
               eventTime=time if "T" in time or time.startswith("2") else f"2017-05-01T{time}",
               lat=lat, long=9.0, eventId=eid, eventType="location", speed=speed, fuel=fuel,
               mileage=mileage, gForce=g)
    row.update(extra)
    return tuple(row[c] for c in _COLS)


HAND_CHECKED = [
    event("A", "e01", "08:00:00Z", 45.000, speed=0.0, fuel=80.0, mileage=1000.0, driver="d1"),
    event("A", "e02", "08:00:10Z", 45.001, fuel=79.5, g=-0.5, phone="p1", driver="d1"),
    event("A", "e03", "08:00:20Z", 45.002, speed=85.0, mileage=1000.2, g=-0.51, phone="p1", driver="d1"),
    event("A", "e04", "08:00:30Z", 45.004, speed=90.0, fuel=95.0, g=-0.9, phone="p2", driver="d2"),
    event("A", "e05", "08:00:40Z", 45.005, fuel=94.0, mileage=1000.5, g=0.2, phone="p2", driver="d2"),
    event("B", "e06", "08:00:00Z", 46.000, mileage=500.0, phone="p3", driver="d3"),
    event("C", "e07", "08:00:00Z", 47.000, fuel=50.0, driver="d4"),
    event("C", "e08", "08:00:10Z", 47.000, speed=0.0, mileage=700.0, driver="d4"),
    event("C", "e09", "08:00:20Z", 47.000, driver="d4"),
    event("D", "e10", "08:00:00Z", 48.000, mileage=300.0, driver="d5"),
    event("D", "e11", "08:00:00Z", 48.001, speed=20.0, driver="d5"),
    event("E", "e12", "10:00:00+02:00", 49.000, speed=30.0, mileage=100.0, driver="d6"),
    event("E", "e13", "09:00:00Z", 49.100, speed=30.0, mileage=112.0, driver="d7"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)
