"""Record layouts and the constants of the trip rules."""

from pyspark.sql import types as T

# The fixed 16-field telemetry message, in wire order.
STRING_FIELDS = ("dongleId", "driverId", "busId", "driverPhoneId", "eventTime", "eventId", "eventType")
DOUBLE_FIELDS = ("lat", "long", "speed", "heading", "fuel", "mileage", "battery", "gForce", "speedChange")
MESSAGE_FIELDS = (
    "dongleId", "driverId", "busId", "driverPhoneId", "eventTime", "lat", "long", "eventId",
    "eventType", "speed", "heading", "fuel", "mileage", "battery", "gForce", "speedChange",
)

TELEMETRY_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType() if name in STRING_FIELDS else T.DoubleType(), True)
     for name in MESSAGE_FIELDS]
)

# Event columns after normalisation: ``long`` is carried as ``lon``.
EVENT_FIELDS = tuple("lon" if name == "long" else name for name in MESSAGE_FIELDS)
EVENT_DOUBLES = tuple("lon" if name == "long" else name for name in DOUBLE_FIELDS)

# Queue records as a Kafka source delivers them.
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

SPEED_READING = T.StructType([T.StructField("time", T.StringType()), T.StructField("speed", T.DoubleType())])
STOP_POSITION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType())])

# Column order of a trip summary record.
TRIP_COLUMNS = (
    "dongleId", "driverId", "busId", "driverPhoneId", "tripStartTime", "tripEndTime",
    "hardBrakes", "speeding", "busStops", "fuelConsumed", "distanceCovered",
)

# Sphere radius in metres used for leg distances.
EARTH_RADIUS_M = 6378100.0
# A hard brake is a longitudinal acceleration strictly below this many g.
HARD_BRAKE_G = -0.5
# Default silence that ends a trip, in seconds (30 minutes).
TRIP_GAP_S = 1800
# Width in seconds of the time slices a bus's track is cut into, so that one
# busy bus id never has to be ordered inside a single task.
SLICE_S = 3600
# Events of one bus that are ordered together; busier slices are made narrower.
MAX_SLICE_ROWS = 5_000_000
# Event kind the message schema declares.
LOCATION_EVENT = "location"
