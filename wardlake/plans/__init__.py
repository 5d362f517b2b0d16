"""Jobs that build the bronze, silver and gold layers.

A function that takes ``(spark, source_dir)`` is a job entry point: it reads the source tables in
that directory and returns its result. Jobs that write tables also take ``lake_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. The other functions operate on DataFrames and
tables, and can be applied to layers that are already persisted.

Each ``x_sql`` module is a reference implementation of module ``x`` in plain DuckDB SQL, which the
tests compare with the job output.
"""
