"""Table-level entry points: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``. Jobs that
write (exports, published tables, models, stream checkpoints) write below the session's
shared work folder (``spark.checkpoint.dir``).
"""
