"""Predefined jobs and reports that run on a directory of tables.

Each query takes a SparkSession and a data directory and returns a DataFrame. Additional options are
keyword arguments. Queries that write take an ``output_dir`` and never modify the data directory. To
use tables in databases or at other paths, pass a locations file instead of the directory.
"""
