"""frostline: hourly power-load analytics and day-ahead forecasting for
refrigerated containers ("reefers") on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can prune columns, push filters to the
Parquet scan and fuse the work into whole-stage code.  The ``plans`` package
composes operators into end-to-end jobs and ``jobs`` exposes each job as a
function of ``(spark, data_dir)`` over the standard table layout.
"""

__version__ = "0.1.0"
