"""Predefined queries over a directory of warehouse tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
outputs to a new scratch directory; call the job in `textgate.plans` to choose the directory.

Queries that can be expressed in SQL have a matching `..._SQL` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare each query against it.
"""
