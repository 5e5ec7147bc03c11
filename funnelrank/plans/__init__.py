"""End-to-end jobs, grouped by domain.

A job is a function ``job(spark, data_dir, *, settings...)`` that reads the input tables under ``data_dir``, composes
operators, writes any outputs under ``output``, and returns its result as a DataFrame. Where the result can be
specified exactly, a ``.sql`` file of the same name next to the job provides the reference SQL.
"""
