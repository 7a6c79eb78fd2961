"""Parse the string cells of an export. Malformed values become null instead of failing the job.

Spark's casts are too permissive (they accept ``1d``, ``NaN`` or a bare year), so each cell is first
validated with a regex. This also avoids a costly cast exception for every missing-value marker.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_to_timestamp, unix_micros

from airlens.config import MISSING_MARKERS, PHYSICAL_RANGES
from airlens.functions import clock

# Fast path: nearly every number is a plain decimal, which is cheap to match and cannot overflow.
_PLAIN_NUMBER = r"\A\d{1,300}+(?:\z|\.\d*+\z)"
_ANY_NUMBER = r"\A *[+-]?(?:\d+\.\d*|\.?\d+)(?:[eE][+-]?\d+)? *\z"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
_TIMESTAMP = rf"\A *+({_DATE}[ T]{_TIME}){_ZONE} *+\z"


def _parse_with_format(cell: str, pattern: str) -> Column:
    """Parse as UTC, since a station's local time may fall in a DST gap of the session time zone."""
    instant = try_to_timestamp(expr(f"concat(trim({cell}), ' Z')"), lit(f"{pattern} X"))
    return clock.from_epoch(unix_micros(instant))


def parse_timestamp(cell: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp with optional seconds, then try each fallback format in order.

    Any time zone offset is ignored and the wall-clock time is preserved.
    """
    wall_clock = f"get(regexp_extract_all({cell}, r'{_TIMESTAMP}', 1), 0)"
    iso_ts = expr(f"try_cast({wall_clock} AS TIMESTAMP_NTZ)")
    return coalesce(
        iso_ts, *(_parse_with_format(cell, pattern) for pattern in fallback_formats)
    )


def _finite_or_null_sql(number: str) -> str:
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def finite_or_null(number: str) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return expr(_finite_or_null_sql(number))


def parse_numbers(cells: str) -> Column:
    """Parse an array of cells as finite doubles (ASCII digits; optional sign, point and exponent).

    Uses a single ``transform`` because separate expressions for all 18 measures generate a method
    that is too large for the JVM to compile.
    """
    return expr(
        f"""transform({cells}, cell -> CASE
                WHEN cell RLIKE r'{_PLAIN_NUMBER}' THEN double(cell)
                WHEN cell RLIKE r'{_ANY_NUMBER}' THEN {_finite_or_null_sql("double(cell)")} END)"""
    )


def is_missing(cell: str) -> Column:
    """Return whether the cell is null, blank or a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(f"coalesce(trim({cell}) IN ({markers}), true)")


def clamp(measure: str) -> Column:
    """Clamp a measure to its physical range. Unlike ``greatest``, this preserves nulls."""
    low, high = PHYSICAL_RANGES[measure]
    return expr(
        f"CASE WHEN {measure} < {low} THEN {low}D WHEN {measure} > {high} THEN {high}D"
        f" ELSE {measure} END"
    )


def split_csv(line: str) -> Column:
    """Split a CSV line into cells and strip their enclosing quotes.

    Doubled quotes are not unescaped, since headers, timestamps and numbers never contain them.
    """
    cell_pattern = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)'
    return expr(f"""IF(contains({line}, '"'),
               regexp_extract_all(concat(',', {line}), r'{cell_pattern}', 1),
               split({line}, ','))""")
