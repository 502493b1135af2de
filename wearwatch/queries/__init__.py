"""Ready-to-run queries over a data directory.

Each query takes a SparkSession and the directory containing the input tables, and returns a DataFrame. Queries
that write tables also accept ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Queries that accept a ``run_id`` resume an interrupted run when called with the same ``output`` and ``run_id``.
"""
