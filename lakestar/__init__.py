"""lakestar: a PySpark engine that builds and queries a dimensional sales warehouse.

Source exports and change feeds of a wholesale distributor are conformed into
Parquet dimensions with dense surrogate keys, type 2 history views, latest-row
views and a sales fact whose keys are the dimension versions valid on each order
date.  Everything runs as Spark DataFrame / SQL / Structured Streaming jobs.
"""

__all__ = ["session"]
