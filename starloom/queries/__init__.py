"""Ready-to-run jobs over a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``root``, the output directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
