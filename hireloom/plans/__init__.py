"""Pipelines that apply operators to tables.

Each module defines two kinds of function. A *job* takes a ``Store``, updates its tables in a single commit
and is safe to rerun. A *named query* takes ``(spark, data_dir)`` and returns a DataFrame; any job it
invokes runs on a sandbox store, so the tables in ``data_dir`` are never modified.
"""
