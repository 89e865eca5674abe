"""Declared schemas of every source and staging table.

Sources are always read with these schemas, never inferred. Column names keep
the sources' spelling; the star-schema tables use snake_case.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
          "DOUBLE": DoubleType(), "DATE": DateType()}


def _schema(columns: str) -> StructType:
    """Schema from a 'name TYPE, name TYPE' list of flat columns."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# One song record per JSON file of the catalog (num_songs is always 1).
SONG_FILE = _schema(
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year INT")

# The catalog as a table: the song record plus the file it came from.
SONG_CATALOG = _schema(
    "song_id STRING, num_songs INT, artist_id STRING, artist_latitude DOUBLE, "
    "artist_longitude DOUBLE, artist_location STRING, artist_name STRING, title STRING, "
    "duration DOUBLE, year INT, file_path STRING")

# The 18 fields of one activity-log event, in staging column order.
LOG_EVENT = _schema(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, "
    "ts BIGINT, userAgent STRING, userId STRING")

LOG_EVENT_FIELDS = [f.name for f in LOG_EVENT.fields]

# The typed log as a table: each event plus the daily file it arrived in.
LISTEN_LOG = StructType([*_schema("log_file STRING").fields, *LOG_EVENT.fields])

# Raw JSON lines of later log files, one row per line.
LOG_LINES = _schema("file_path STRING, line_no INT, line STRING")

# The 17 columns of a daily event CSV file (no user agent; ts in scientific notation).
EVENT_CSV = _schema(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, "
    "ts DOUBLE, userId INT")

# Rows of the daily event CSV files with the file and line they came from.
DAILY_EVENTS = StructType(
    [*_schema("file_name STRING, line_no INT").fields, *EVENT_CSV.fields])

# Wildfire database rows (25 columns); both dates are Julian day numbers.
FIRE_RECORDS = _schema(
    "OBJECTID STRING, FOD_ID STRING, FPA_ID STRING, FIRE_CODE STRING, FIRE_NAME STRING, "
    "ICS_209_INCIDENT_NUMBER STRING, ICS_209_NAME STRING, MTBS_ID STRING, "
    "MTBS_FIRE_NAME STRING, COMPLEX_NAME STRING, FIRE_YEAR INT, DISCOVERY_DATE DOUBLE, "
    "DISCOVERY_DOY STRING, DISCOVERY_TIME STRING, STAT_CAUSE_CODE DOUBLE, "
    "STAT_CAUSE_DESCR STRING, CONT_DATE DOUBLE, CONT_DOY STRING, CONT_TIME STRING, "
    "FIRE_SIZE DOUBLE, FIRE_SIZE_CLASS STRING, STATE STRING, COUNTY STRING, "
    "FIPS_CODE STRING, FIPS_NAME STRING")

# Daily air-quality summary rows (29 columns).
AIR_SAMPLES = _schema(
    "state_code INT, county_code STRING, site_num STRING, parameter_code INT, poc INT, "
    "latitude DOUBLE, longitude DOUBLE, datum STRING, parameter_name STRING, "
    "sample_duration STRING, pollutant_standard STRING, date_local STRING, "
    "units_of_measure STRING, event_type STRING, observation_count INT, "
    "observation_percent STRING, arithmetic_mean DOUBLE, first_max_value DOUBLE, "
    "first_max_hour INT, aqi INT, method_code INT, method_name STRING, "
    "local_site_name STRING, address STRING, state_name STRING, county_name STRING, "
    "city_name STRING, cbsa_name STRING, date_of_last_change DATE")

# Weekly drought statistics per county.
DROUGHT_REPORTS = _schema(
    "releaseDate DATE, FIPS BIGINT, county STRING, state STRING, NONE DOUBLE, D0 DOUBLE, "
    "D1 DOUBLE, D2 DOUBLE, D3 DOUBLE, D4 DOUBLE, validStart DATE, validEnd DATE, "
    "domStatisticFormatID INT")

# Monthly mean temperature per state or region.
STATE_TEMPERATURES = _schema(
    "dt DATE, AverageTemperature DOUBLE, AverageTemperatureUncertainty DOUBLE, "
    "State STRING, Country STRING")

# Home-country states: full name and two-letter abbreviation.
STATE_CODES = _schema("state STRING, abbr STRING")

SOURCE_SCHEMAS: dict[str, StructType] = {
    "song_catalog": SONG_CATALOG,
    "listen_log": LISTEN_LOG,
    "log_lines": LOG_LINES,
    "daily_events": DAILY_EVENTS,
    "fire_records": FIRE_RECORDS,
    "air_samples": AIR_SAMPLES,
    "drought_reports": DROUGHT_REPORTS,
    "state_temperatures": STATE_TEMPERATURES,
    "state_codes": STATE_CODES,
}
