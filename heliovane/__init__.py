"""Wind and solar power forecasting on Apache Spark, for any number of provinces at once."""

__version__ = "0.1.0"
