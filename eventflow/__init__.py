"""eventflow: clickstream and weather-station analytics on Apache Spark.

The package turns the raw ``user-events`` topic, the landed envelope table, user
profiles, sensor readings and stored weather-service replies into the reports,
alerts and feeds an e-commerce and environmental-monitoring team runs. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans it and the same code serves batch tables
and Structured Streaming sources where the semantics allow.
"""

__all__ = ["session", "schemas"]
