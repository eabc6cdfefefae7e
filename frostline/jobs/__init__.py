"""Jobs over the standard data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per table (``reefer_readings.parquet``,
``target_hours.parquet``, ...).  Jobs that write tables put them in a fresh
folder under the session's checkpoint folder and return what they wrote.
"""
