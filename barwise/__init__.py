"""barwise: daily price-bar analytics on Spark.

Loads landed open/high/low/close/volume bars, validates and stages them,
computes indicators, forecasts every symbol, checks data quality, keeps a
type-2 history of staged bars and answers reporting queries. Every step is a
DataFrame -> DataFrame function built from Spark's built-in expressions, so
Catalyst plans it and the work scales out by key.
"""

__version__ = "0.1.0"
