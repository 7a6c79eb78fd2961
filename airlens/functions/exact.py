"""Fixed-point means that match exact decimal arithmetic on the reported readings.

A floating-point ``avg`` of 59.9, 60.0 and 60.1 may fall on either side of 60 depending on row
order, which can change a day's category. Casting to ``decimal`` fixes that but requires a string
conversion per row. A *tally* is an equally exact accumulator that costs a few multiplications:

``n``
    the count of non-null values;
``milli``
    their sum in integer thousandths, which fits four trillion readings of 2000 without overflow;
``pico``
    the remainder of the sum, in units of 1e-12. It is 0 for typical readings, an integer for
    readings with up to twelve decimal places, and limited to double precision beyond that.

Tallies are additive, so they can be pre-aggregated, rolled up, windowed and kept as streaming
state. When the true mean is a short decimal, such as a limit or a rounding tie, ``mean`` returns
the double that prints as that decimal. Comparisons, ``round`` (HALF_UP) and ``bround`` (HALF_EVEN)
then agree with exact arithmetic. Use tallies only for measures with a physical range; unbounded
measures may overflow.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

_FIELDS = ("n", "milli", "pico")


def _milli(value: str) -> str:
    return f"CAST(rint({value} * 1e3) AS BIGINT)"


def _pico(value: str) -> str:
    scaled = f"{value} * 1e12"
    rounded = f"IF(rint({scaled}) / 1e12 = {value}, rint({scaled}), {scaled})"
    return f"{rounded} - rint({value} * 1e3) * 1e9"


def _tally_struct(n: str, milli: str, pico: str) -> Column:
    return expr(f"named_struct('n', {n}, 'milli', {milli}, 'pico', {pico})")


def tally_agg(value: str) -> Column:
    """Aggregate a group's non-null values into a tally."""
    return _tally_struct(
        f"count({value})", f"sum({_milli(value)})", f"sum({_pico(value)})"
    )


def row_tally(value: str) -> Column:
    """Convert a single row's value to a tally."""
    return _tally_struct(f"IF({value} IS NULL, 0L, 1L)", _milli(value), _pico(value))


def merge(tally: str) -> Column:
    """Aggregate a group's tallies into a single tally."""
    return _tally_struct(*(f"sum({tally}.{field})" for field in _FIELDS))


def merge_over_window(tally: str, window: WindowSpec) -> Column:
    """Merge the tallies in a window frame into a single tally."""
    return struct(
        *(F.sum(f"{tally}.{field}").over(window).alias(field) for field in _FIELDS)
    )


def mean(tally: str, divisor: int = 1) -> Column:
    """Return the mean of a tally, or null if it is empty. Equal fractions give the same double."""
    n = f"{tally}.n" if divisor == 1 else f"({tally}.n * {divisor})"
    quotient = f"({tally}.milli DIV {n}) * 1e9"
    fraction = f"(({tally}.milli % {n}) * 1e9 + {tally}.pico) / {n}"
    return expr(f"({quotient} + {fraction}) / 1e12")


def round_float_noise(value: Column) -> Column:
    """Remove floating-point error from a sum or difference of means so ties round correctly."""
    return F.round(value, 11)


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0. Dividing once keeps ties exact."""
    return expr(f"try_divide(100D * ({part}), {total})")
