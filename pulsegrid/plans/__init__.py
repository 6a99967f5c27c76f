"""Predefined queries and end-to-end jobs.

Each query takes `(spark, data_dir)`, reads the tables defined in `pulsegrid.sources.tables` from
that directory and returns a DataFrame. Queries that write data also take an `output` directory,
which defaults to a new directory in the cluster's shared scratch space.
"""
