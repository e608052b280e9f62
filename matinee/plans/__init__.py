"""Batch jobs and analyses, with one package per subject area.

Each has two forms: a composable DataFrame transformation, and a ``run_<name>(spark, data_dir)``
entry point that applies it to the Parquet tables in a directory. Where the result can be specified
exactly, a ``<name>.sql`` file next to the code provides a DuckDB reference query for the tests.
"""
