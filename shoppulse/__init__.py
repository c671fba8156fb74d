"""shoppulse: real-time shop analytics on Spark DataFrames and Structured Streaming.

The package turns an online shop's raw app logs, collector posts and database change feed
into daily-active-device tables, order revenue, coupon-abuse alerts and dashboard reports.

Layout:
    sources/    readers for the topic, collector and change-feed tables (batch and stream)
    functions/  column expressions: JSON checks, time fields, masking, word matching
    operators/  DataFrame -> DataFrame transformations shared by batch and streaming jobs
    sinks/      replay-safe table writers (partition overwrite, upsert)
    streaming/  Structured Streaming jobs built from the same operators
    plans/      whole jobs over a folder of input tables, one function per report or table
"""

__version__ = "0.1.0"
