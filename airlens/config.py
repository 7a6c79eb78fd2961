"""Network configuration, measure definitions and air-quality standards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class NetworkConfig:
    """The location assigned to new stations and the format of their exports.

    The city also appears in export file names. ``time_formats`` are patterns such as
    ``dd-MM-yyyy HH:mm``, tried in order on non-ISO timestamps. Formats are never inferred.
    """

    city: str = "Velmora"
    state: str = "Ostrevane"
    time_formats: tuple[str, ...] = ()


DEFAULT_NETWORK = NetworkConfig()

# Maps each column name to its header in a station export, in stored column order.
EXPORT_HEADERS = {
    "ts": "Timestamp",
    "pm25": "PM2.5 (µg/m³)",
    "pm10": "PM10 (µg/m³)",
    "nitric_oxide": "NO (µg/m³)",
    "no2": "NO2 (µg/m³)",
    "nox": "NOx (ppb)",
    "nh3": "NH3 (µg/m³)",
    "so2": "SO2 (µg/m³)",
    "co": "CO (mg/m³)",
    "ozone": "Ozone (µg/m³)",
    "benzene": "Benzene (µg/m³)",
    "toluene": "Toluene (µg/m³)",
    "air_temp": "AT (°C)",
    "rh": "RH (%)",
    "ws": "WS (m/s)",
    "wd": "WD (deg)",
    "rf": "RF (mm)",
    "sr": "SR (W/mt2)",
    "bp": "BP (mmHg)",
}

MEASURES = tuple(column for column in EXPORT_HEADERS if column != "ts")

# An export missing any of these columns cannot be summarised, so it is not loaded.
REQUIRED_COLUMNS = ("ts", "pm25", "pm10", "no2", "so2", "co", "ozone")

# Sentinel strings that data loggers write for missing values, matched after trimming.
MISSING_MARKERS = ("NA", "None", "---", "")

# The physically possible (min, max) of each measure.
PHYSICAL_RANGES = {
    "pm25": (0, 1500),
    "pm10": (0, 2000),
    "no2": (0, 500),
    "so2": (0, 500),
    "co": (0, 50),
    "ozone": (0, 600),
    "air_temp": (-10, 60),
    "rh": (0, 100),
}

# Wind speed is stored as reported. By default the models treat this range, in m/s, as valid.
VALID_WIND_RANGE = (0, 40)

# National ambient air quality standards (NAAQS). An exceedance is strictly above the limit.
LIMITS = {"pm25": 60, "pm10": 100, "no2": 80, "so2": 80, "co": 2, "ozone": 100}

# Candidates for the daily dominant pollutant, in tie-break order.
DOMINANT_CANDIDATES = ("pm25", "pm10", "no2", "so2")

# Air-quality categories and their inclusive PM2.5 lower bounds.
AQI_BANDS = {
    "Good": 0,
    "Satisfactory": 30,
    "Moderate": 60,
    "Poor": 90,
    "Very Poor": 120,
    "Severe": 250,
}

# National air-quality index values and the matching concentration breakpoints per pollutant. The
# standard leaves the last band open-ended, so it is given the width of the previous band.
INDEX_STEPS = (0, 50, 100, 200, 300, 400, 500)
INDEX_BREAKPOINTS = {
    "pm25": (0, 30, 60, 90, 120, 250, 380),
    "pm10": (0, 50, 100, 250, 350, 430, 510),
    "no2": (0, 40, 80, 180, 280, 400, 520),
    "so2": (0, 40, 80, 380, 800, 1600, 2400),
    "co": (0, 1, 2, 10, 17, 34, 51),
    "ozone": (0, 50, 100, 168, 208, 748, 1288),
}

# The index uses the worst eight-hour period for these pollutants and the whole day for the others.
EIGHT_HOUR_POLLUTANTS = ("co", "ozone")

# Display labels of the pollutants available in searches and reports.
POLLUTANT_LABELS = {
    "pm25": "PM2.5 (µg/m³)",
    "pm10": "PM10 (µg/m³)",
    "no2": "NO₂ (µg/m³)",
    "so2": "SO₂ (µg/m³)",
    "co": "CO (mg/m³)",
    "ozone": "Ozone (µg/m³)",
    "nitric_oxide": "NO (µg/m³)",
    "nh3": "NH₃ (µg/m³)",
}

REPORTED_POLLUTANTS = tuple(POLLUTANT_LABELS)

# Search form options.
ALL_STATIONS = "All Stations"
RAW, HOURLY, DAILY = GRAINS = ("15-min raw", "Hourly avg", "Daily avg")
