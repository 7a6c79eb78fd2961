"""K-means clustering of stations by their normalised daily PM2.5 profile.

MLlib's k-means initialises from random samples, which depend on the partitioning, and may stop
early or leave a cluster empty. This implementation initialises from each station's peak hour,
reseeds an empty cluster with the station farthest from its centroid, and iterates until assignments
converge. Each iteration is one Spark aggregation that collects only per-cluster summaries.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour, struct

from airlens.cluster.scratch import materialize
from airlens.functions import exact

HOURS = 24

# Distances below this threshold are treated as rounding error.
_DISTANCE_TOLERANCE = 1e-12

Point = list[float]


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each station's 24 hourly means, normalised by their average.

    Stations with a missing hour or a zero average are excluded.
    """
    hourly_means = (
        readings.filter("pm25 IS NOT NULL")
        .groupBy("station_id", hour("ts").alias("hour"))
        .agg(exact.tally_agg("pm25").alias("pm25"))
        .withColumn("level", exact.mean("pm25"))
    )
    raw_profiles = hourly_means.groupBy("station_id").agg(
        expr("sort_array(collect_list(struct(hour, level))).level AS levels")
    )
    return (
        raw_profiles.withColumn(
            "average", expr(f"aggregate(levels, 0D, (a, b) -> a + b) / {HOURS}")
        )
        .filter(f"size(levels) = {HOURS} AND average != 0")
        .selectExpr(
            "station_id", "transform(levels, level -> level / average) AS profile"
        )
    )


def _distance_to(centroid: Point) -> str:
    centroid_sql = ", ".join(f"{coordinate!r}D" for coordinate in centroid)
    squared_diffs = (
        f"zip_with(profile, array({centroid_sql}), (x, c) -> (x - c) * (x - c))"
    )
    return f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b))"


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = (
        f"struct({_distance_to(centroid)} AS distance, {i} AS cluster)"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _assign_clusters(profiles: DataFrame, centroids: list[Point]) -> DataFrame:
    assignments = profiles.withColumn("nearest", _nearest_centroid(centroids))
    return assignments.select(*profiles.columns, "nearest.*")


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one summary row per cluster. Decimal sums make centroids independent of row order."""
    means = ", ".join(
        f"double(avg(CAST(profile[{h}] AS DECIMAL(20, 18))))" for h in range(HOURS)
    )
    summaries = assignments.groupBy("cluster").agg(
        expr(f"array({means}) AS centre"),
        F.min("station_id").alias("first_station"),
        F.max(struct("distance", "profile")).alias("misfit"),
    )
    return sorted(summaries.collect())


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id`` (the cluster's lowest station id) and ``distance`` to the centroid."""
    peak_bucket = (
        f"(array_position(profile, array_max(profile)) - 1) * {n_clusters} DIV {HOURS}"
    )
    summaries = _summarise_clusters(
        profiles.selectExpr("*", f"{peak_bucket} AS cluster", "0D AS distance")
    )
    if not summaries:
        return profiles.selectExpr("*", "station_id AS cluster_id", "0D AS distance")
    history = []
    centroids = [cluster.centre for cluster in summaries]
    while centroids not in history:
        history.append(centroids)
        summaries = _summarise_clusters(_assign_clusters(profiles, centroids))
        centroids = [cluster.centre for cluster in summaries]
        farthest = max(cluster.misfit for cluster in summaries)
        if len(summaries) < n_clusters and farthest.distance > _DISTANCE_TOLERANCE:
            centroids.append(farthest.profile)
    when_clauses = " ".join(
        f"WHEN {row.cluster} THEN {row.first_station}L" for row in summaries
    )
    return _assign_clusters(profiles, history[-1]).selectExpr(
        *profiles.columns, f"CASE cluster {when_clauses} END AS cluster_id", "distance"
    )


def station_profile_clusters(readings: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster stations by daily profile into types such as roadside or residential."""
    return cluster_profiles(materialize(daily_profiles(readings)), n_clusters)
