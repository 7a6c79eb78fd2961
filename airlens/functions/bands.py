"""Column expressions that bucket pollution and wind readings into categories.

The three wind-speed schemes serve different analyses, so their thresholds differ intentionally.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from airlens.config import AQI_BANDS

CALM, WINDY = "Calm", "Windy"
CALM_BELOW, WINDY_FROM = 1, 3

# Wind categories and their exclusive upper bounds in m/s.
WIND_CATEGORIES = {
    "Calm (<1 m/s)": 1,
    "Light (1-2 m/s)": 2,
    "Moderate (2-4 m/s)": 4,
    "Strong (>4 m/s)": float("inf"),
}

# Chart bins and their inclusive upper bounds in m/s. The first bin starts at 0, exclusive.
WIND_BINS = {"<1 m/s": 1, "1–2": 2, "2–3": 3, "3–5": 5, ">5": 100}

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def first_matching_label(conditions: dict[str, str]) -> Column:
    """Return the first label whose SQL condition is true, or null if none matches."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return expr(f"CASE {branches} END")


def aqi_category(pm25: str) -> Column:
    """Map a PM2.5 level to its AQI category. Negative (invalid) levels map to the worst one."""
    (worst_label, worst_start), *lower_bands = reversed(AQI_BANDS.items())
    conditions = {worst_label: f"{pm25} >= {worst_start} OR {pm25} < 0"}
    return first_matching_label(
        conditions | {label: f"{pm25} >= {start}" for label, start in lower_bands}
    )


def wind_category(speed: str) -> Column:
    """Map a wind speed to one of four categories that together cover all speeds."""
    return first_matching_label(
        {
            label: f"{speed} < double('{upper}')"
            for label, upper in WIND_CATEGORIES.items()
        }
    )


def wind_bin(speed: str) -> Column:
    """Map a wind speed to one of five chart bins, or null if non-positive or implausibly high."""
    return first_matching_label(
        {
            label: f"{speed} > 0 AND {speed} <= {upper}"
            for label, upper in WIND_BINS.items()
        }
    )


def wind_extreme(speed: str) -> Column:
    """Label a wind speed as ``Calm`` or ``Windy``, or null between the two thresholds."""
    return first_matching_label(
        {CALM: f"{speed} < {CALM_BELOW}", WINDY: f"{speed} >= {WINDY_FROM}"}
    )


def wind_sector(speed: str, direction: str) -> Column:
    """Return ``Calm`` at low speeds, else the upwind compass sector (null if direction is invalid)."""
    width = 360 / len(COMPASS_SECTORS)
    sector = first_matching_label(
        {
            name: f"{direction} < {(i + 0.5) * width}D"
            for i, name in enumerate(COMPASS_SECTORS)
        }
    )
    return when(col(speed) < CALM_BELOW, CALM).when(
        col(direction).between(0, 360), coalesce(sector, lit(COMPASS_SECTORS[0]))
    )
