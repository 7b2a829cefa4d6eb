"""farebox: a Spark-native batch pipeline for taxi trip records.

Raw monthly trip files whose column types drift are cleaned into partitioned
datasets, staged (one row per vendor and pickup time), joined to a zone
dimension into a trip fact, aggregated into monthly revenue, checked for data
quality, and analysed. Everything runs as DataFrame plans on Spark.
"""

__version__ = "0.1.0"
