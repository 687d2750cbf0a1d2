"""logsift: web-server access-log processing on Apache Spark.

Parses raw access-log lines into typed tables, sets malformed lines aside,
labels each request's browser, operating system and device, removes unwanted
traffic, profiles what each rule removes, reports on traffic, users and
latency, and loads the result into partitioned files or serving tables.

Everything is a DataFrame transform built from Spark's built-in expressions:
the same code runs on one day's file or on months of logs across a cluster.
"""

__version__ = "0.1.0"
