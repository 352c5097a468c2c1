"""Carousel analytics on Spark.

Turns carousel impressions (prints), taps and payments (pays) into a training table for a
tap model, loads the landed source files into day-partitioned tables, and reports on the
quality and behaviour of the data.  Every job is a plan of built-in DataFrame / Spark SQL
operations over the caller's ``SparkSession``; nothing collects event rows to the driver.
"""

from carousel_analytics.windows import FeatureWindows

__all__ = ["FeatureWindows"]
