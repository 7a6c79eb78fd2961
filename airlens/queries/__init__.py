"""Predefined queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Batch queries that need only stations and readings also accept a store folder.

Queries never modify their input stations or readings. Any output is written to a new folder under
``spark.checkpoint.dir``. To choose the output location, call the job in ``airlens.plans`` or
``airlens.streaming`` directly.
"""
