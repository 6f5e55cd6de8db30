"""towerflow: mobile-network usage analytics on Spark.

Antennas report device traffic as JSON messages on a topic.  The speed layer
decodes them, archives every event as hour-partitioned Parquet and publishes
five-minute byte totals per antenna, device and app.  The batch layer reads an
archived hour back, computes hourly totals per antenna, app, device and user
e-mail, and finds devices that exceeded their hourly byte quota.  A serving
view combines both layers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so the same code runs over static tables and over streams.
"""

__version__ = "0.1.0"
