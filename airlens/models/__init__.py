"""Statistical models of the readings. Spark aggregates the data, leaving small systems to solve."""
