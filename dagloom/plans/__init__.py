"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)``, passes the tables from ``dagloom.sources.tables`` to the operators
and returns a DataFrame. See the operators' docstrings for details of the output columns.
"""
