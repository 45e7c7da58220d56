"""tripforge: school-bus telemetry trip engine on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so one rule (validity, ordering, speed filling, trip splitting)
serves batch jobs, streaming jobs and reports alike.
"""

__version__ = "0.1.0"
