"""Transformations that take DataFrames and return a DataFrame.

Most are lazy and only build a query plan. Those that reuse an intermediate result materialise it
eagerly as a table in the cluster's shared directory.
"""
