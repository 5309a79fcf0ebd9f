"""Operators that prepare web text as training data: extraction, counting, deduplication, filtering, mixing.

Each module holds one operator with a general interface over DataFrames, and
a job taking ``(spark, tables_dir)`` that applies it to a folder of tables.
Python workers import this package, so install it (or ship it with
``--py-files``) on the cluster.
"""
