"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory in the cluster's shared scratch space; call the underlying job directly to set the output path.
"""
