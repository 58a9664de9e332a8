"""tarmac: airline on-time analytics on Apache Spark.

The library loads flight history, raw landing files, the aircraft registry and
the airport list into typed DataFrames and answers questions about delays,
airport traffic, carriers, aircraft age and weather with built-in Spark
DataFrame operations.  Every analysis takes DataFrames (or a session and
paths) and returns a DataFrame whose plan Catalyst optimises; nothing is
collected to the driver.

Subpackages:

* ``sources``   – readers and ingest rules for the raw and typed inputs.
* ``functions`` – reusable column expressions (hour buckets, eras, parsing).
* ``operators`` – the analyses: traffic, delays, carriers, fleet, weather,
  routes, data quality, sketches, the route network and learned models.
* ``plans``     – multi-step jobs: reports, stored summaries, exports, the
  flight-history merge and the all-questions batch.
* ``streaming`` – Structured Streaming jobs over landing deliveries.
"""

__version__ = "0.1.0"
