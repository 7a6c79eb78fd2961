"""Parse export file names, which are the only way to identify the source station."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, trim

UNKNOWN_SITE = "unknown"

# Files that Spark treats as hidden are read from a copy with this name prefix.
HIDDEN_FILE_ALIAS_PREFIX = "airlens-unhidden-"


def _stem(file_name: str) -> str:
    return rf"regexp_replace({file_name}, r'\.[^.]*+\z', '')"


def site_id(file_name: str) -> Column:
    """Extract the first full ``site_<digits>`` match from the file stem, or ``unknown`` if none."""
    return expr(
        f"coalesce(regexp_substr({_stem(file_name)}, 'site_[0-9]+'), '{UNKNOWN_SITE}')"
    )


def extract_station_name(file_name: str, site_id: str, city: str) -> Column:
    """Derive an unregistered station's name from the text after the site id, without the city."""
    raw_name = expr(f"substring_index({_stem(file_name)}, concat({site_id}, '_'), -1)")
    return trim(replace(replace(raw_name, lit(f"_{city}")), lit("_"), lit(" ")))


def source_file_name() -> Column:
    """Return the original name of a row's source file, which Spark reports URL-encoded."""
    name = "_metadata.file_name"
    decoded = (
        f"IF(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
    )
    return expr(f"replace({decoded}, '{HIDDEN_FILE_ALIAS_PREFIX}')")
