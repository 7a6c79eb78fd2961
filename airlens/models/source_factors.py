"""Source apportionment: decompose each city's daily pollutant mix into a few fixed profiles.

Spark aggregates the readings to one row per city and day, so a city's row count is bounded by the
date range regardless of its station count. Each city is then factorised independently by
non-negative matrix factorisation (NMF) with missing values (hierarchical alternating least squares;
Cichocki and Phan, 2009).
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, to_date

from airlens.cluster.partitioning import group_with_fixed_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The sources to estimate, and the marker pollutants that identify each one.
SOURCE_MARKERS = {
    "traffic": ("nitric_oxide", "no2", "nox", "co", "benzene", "toluene"),
    "dust": ("pm10", "pm25"),
    "industry": ("so2", "nh3"),
}
SOURCES = tuple(SOURCE_MARKERS)
SPECIES = tuple(name for markers in SOURCE_MARKERS.values() for name in markers)

_SCHEMA = (
    "state string, city string, day date, source string, contribution double, share_pct double, "
    "pm25_contribution double, explained_pct double, converged boolean, "
    + ", ".join(f"profile_{name} double" for name in SPECIES)
)
MAX_SWEEPS = 3000
_TOLERANCE = 1e-5

# For the fit, each day is scaled so that no pollutant exceeds this multiple of its city median.
_MAX_DAY_WEIGHT = 5


def _update_factor(
    factor: np.ndarray,
    fixed_factor: np.ndarray,
    residual: np.ndarray,
    observed_mask: np.ndarray,
) -> None:
    """Update each ``factor`` column by non-negative least squares, and ``residual``, in place."""
    for k, component in enumerate(fixed_factor):
        step = residual @ component / (observed_mask @ component**2).clip(1e-12)
        step = np.maximum(step, -factor[:, k])
        factor[:, k] += step
        residual -= observed_mask * np.outer(step, component)


def factorise(
    concentrations: np.ndarray, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Factorise a days-by-``SPECIES`` matrix into contributions and profiles of the ``SOURCES``.

    NaN marks missing values. Each profile is initialised from its source's markers, which labels
    the factors and makes the result deterministic. Contributions are normalised to a mean of 1, so
    a profile is what its source adds on an average day. Outlier days are scaled down for the fit
    and rescaled afterwards, so they are fully apportioned without distorting the profiles.

    Returns the contributions, the profiles, the explained fraction of the scaled data's sum of
    squares, and whether the fit converged within ``max_sweeps``.
    """
    medians = np.ma.median(
        np.ma.masked_where(~(concentrations > 0), concentrations), axis=0
    ).filled(1.0)
    normalised = concentrations / medians
    observed_mask = np.isfinite(normalised).astype(float)
    normalised[observed_mask == 0] = 0
    day_scale = (normalised.max(axis=1, keepdims=True) / _MAX_DAY_WEIGHT).clip(1)
    scaled = normalised / day_scale
    marker_mask = np.array(
        [[name in markers for name in SPECIES] for markers in SOURCE_MARKERS.values()]
    )
    profiles = np.where(marker_mask, 1.0, 0.05) * observed_mask.any(axis=0)
    contributions = (scaled @ marker_mask.T) / (observed_mask @ marker_mask.T).clip(1)
    residual = observed_mask * (scaled - contributions @ profiles)
    error = np.sum(residual**2)
    total_sum_squares = max(np.sum(scaled**2), 1e-12)
    converged = False
    for _ in range(max_sweeps):
        _update_factor(profiles.T, contributions.T, residual.T, observed_mask.T)
        _update_factor(contributions, profiles, residual, observed_mask)
        prev_error, error = error, np.sum(residual**2)
        if converged := prev_error - error <= _TOLERANCE * (
            prev_error + _TOLERANCE * total_sum_squares
        ):
            break
    contributions *= day_scale
    mean_contributions = contributions.mean(axis=0)
    profiles *= mean_contributions[:, None] * medians
    return (
        contributions / mean_contributions.clip(1e-12),
        profiles,
        1 - error / total_sum_squares,
        converged,
    )


def _apportion(city_pdf: pd.DataFrame, max_sweeps: int) -> pd.DataFrame:
    city_pdf = city_pdf.sort_values("day")
    concentrations = city_pdf[list(SPECIES)].to_numpy(float)
    contributions, profiles, explained_ratio, converged = factorise(
        concentrations, max_sweeps
    )
    weights = contributions * (profiles / profiles.sum(axis=0).clip(1e-12)).sum(axis=1)
    shares = 100 * weights / weights.sum(axis=1, keepdims=True).clip(1e-12)
    return pd.concat(
        city_pdf[["state", "city", "day"]].assign(
            source=source,
            contribution=contributions[:, k],
            share_pct=shares[:, k],
            pm25_contribution=contributions[:, k] * profiles[k, SPECIES.index("pm25")],
            explained_pct=100 * explained_ratio,
            converged=converged,
            **{f"profile_{name}": level for name, level in zip(SPECIES, profiles[k])},
        )
        for k, source in enumerate(SOURCES)
    )


def city_daily_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each city's daily mean of the ``SPECIES``, weighting stations equally."""
    station_daily_df = readings.groupBy("station_id", to_date("ts").alias("day")).agg(
        *(expr(f"avg(IF({name} >= 0, {name}, NULL)) AS {name}") for name in SPECIES)
    )
    return (
        station_daily_df.join(
            stations.select("station_id", "state", "city"), "station_id"
        )
        .groupBy("state", "city", "day")
        .agg(*(avg(name).alias(name) for name in SPECIES))
        .dropna(how="all", subset=list(SPECIES))
    )


def pollution_source_factors(
    readings: DataFrame, stations: DataFrame, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Apportion pollution to sources, returning one row per city, day and source.

    ``contribution`` is the source's relative strength that day, where 1 is its average. Multiplying
    it by a ``profile_`` column gives the concentration attributed to the source. ``share_pct`` is
    the source's share of the day's mix, weighting pollutants equally. ``converged`` is false for a
    city whose fit was still improving after ``max_sweeps``.
    """
    city_groups = group_with_fixed_partitions(
        city_daily_means(readings, stations), "state", "city"
    )
    return city_groups.applyInPandas(
        lambda city_pdf: _apportion(city_pdf, max_sweeps), _SCHEMA
    )
