"""Profiles, roll-ups and checks over the raw sources.

Each function takes the session and the folder holding the source tables. The
``*_SQL`` constants state the same results in plain SQL over tables of the same
names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from rillet import sinks
from rillet.functions.numbers import int_or_sentinel, truncate_to_int
from rillet.functions.text import clean_county, join_label, nan_to_null, row_greatest
from rillet.operators import cleaning, profiling
from rillet.operators.keys import sequence_key
from rillet.plans import environment as E
from rillet.jobs.environment import (CLEAN_AIR_QUALITY_SQL, CLEAN_DROUGHTS_SQL,
                                     CLEAN_TEMPERATURES_SQL, CLEAN_WILDFIRES_SQL)
from rillet.schemas import FIRE_RECORDS, SOURCE_SCHEMAS
from rillet.session import new_work_folder
from rillet.sources.files import read_source_table, sql_on_views

MISSING_TABLES = ["air_samples", "fire_records", "drought_reports", "state_temperatures"]
RAW_TABLES = ["song_catalog", "listen_log", "log_lines", "daily_events", "fire_records",
              "air_samples", "drought_reports", "state_temperatures", "state_codes"]


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name)


def _home(spark: SparkSession, source_dir: str) -> DataFrame:
    temps = _t(spark, source_dir, "state_temperatures")
    return temps.where(F.col("Country") == F.lit(E.HOME_COUNTRY))


# ---------------------------------------------------------------- checks

def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table and whether it differs from zero."""
    out = None
    for name in RAW_TABLES:
        one = (_t(spark, source_dir, name).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table"), "rows", (F.col("rows") != 0).alias("passed")))
        out = one if out is None else out.unionByName(one)
    return out


CHECK_NOT_EMPTY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows, count(*) <> 0 AS passed FROM {t}" for t in RAW_TABLES)


def check_state_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of the state lookup and whether there are exactly 52."""
    n = _t(spark, source_dir, "state_codes").distinct().agg(F.count(F.lit(1)).alias("observed"))
    return n.select("observed", (F.col("observed") == 52).alias("passed"))


CHECK_STATE_COUNT_SQL = """SELECT count(*) AS observed, count(*) = 52 AS passed
FROM (SELECT DISTINCT * FROM state_codes)"""


DUPLICATE_TABLES = ["song_catalog", "listen_log", "daily_events", "fire_records", "air_samples",
                    "drought_reports", "state_temperatures"]


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: total size of all groups of identical rows (NULL when none)."""
    out = None
    for name in DUPLICATE_TABLES:
        one = profiling.count_duplicates(_t(spark, source_dir, name)).select(
            F.lit(name).alias("table"), "duplicates")
        out = one if out is None else out.unionByName(one)
    return out


def _group_all_sql(table: str) -> str:
    cols = ", ".join(f'"{f.name}"' for f in SOURCE_SCHEMAS[table].fields)
    return (f"SELECT '{table}' AS \"table\", CAST(sum(n) AS BIGINT) AS duplicates FROM "
            f"(SELECT count(*) AS n FROM {table} GROUP BY {cols} HAVING count(*) > 1)")


DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL ".join(_group_all_sql(t) for t in DUPLICATE_TABLES)


def missing_fractions(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Fraction NULL or NaN per numeric column of the environmental sources."""
    out = None
    for name in MISSING_TABLES:
        one = profiling.missing_fractions(_t(spark, source_dir, name), threshold, table=name)
        out = one if out is None else out.unionByName(one)
    return out


def drop_all_missing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air rows kept and removed when dropping rows whose measurements are all missing."""
    air = _t(spark, source_dir, "air_samples")
    kept = cleaning.drop_all_missing(air, ["aqi", "arithmetic_mean", "first_max_value"])
    a = kept.agg(F.count(F.lit(1)).alias("kept")).withColumn("_one", F.lit(1))
    b = air.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    return a.join(b, "_one").select("kept", (F.col("total") - F.col("kept")).alias("removed"))


DROP_ALL_MISSING_ROWS_SQL = """
SELECT count_if(NOT all_missing) AS kept, count_if(all_missing) AS removed FROM (
  SELECT aqi IS NULL AND (arithmetic_mean IS NULL OR isnan(arithmetic_mean))
     AND (first_max_value IS NULL OR isnan(first_max_value)) AS all_missing FROM air_samples)"""


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric air column."""
    return profiling.numeric_summary(_t(spark, source_dir, "air_samples"))


def _numeric_fields(table: str):
    return [f for f in SOURCE_SCHEMAS[table].fields
            if f.dataType.simpleString() in ("int", "bigint", "double")]


NUMERIC_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", count({f.name}) AS count, avg({f.name}) AS mean, "
    f"stddev_samp({f.name}) AS stddev, CAST(min({f.name}) AS DOUBLE) AS min, "
    f"CAST(max({f.name}) AS DOUBLE) AS max FROM air_samples" for f in _numeric_fields("air_samples"))

MISSING_FRACTIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", "
    f"avg(CASE WHEN {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() == 'double' else ''} "
    f"THEN 1.0 ELSE 0.0 END) AS fraction, "
    f"avg(CASE WHEN {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() == 'double' else ''} "
    f"THEN 1.0 ELSE 0.0 END) <= 0.5 AS complete FROM {t}"
    for t in MISSING_TABLES for f in _numeric_fields(t))


# ---------------------------------------------------------------- air quality

def missing_aqi_top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five states with the most missing AQI values."""
    air = _t(spark, source_dir, "air_samples")
    counts = air.groupBy("state_name").agg(F.count_if(F.col("aqi").isNull()).cast("long").alias("missing"))
    return profiling.top_k(counts, "missing", 5, "state_name")


MISSING_AQI_TOP_STATES_SQL = """SELECT state_name, count_if(aqi IS NULL) AS missing FROM air_samples
GROUP BY state_name ORDER BY missing DESC, state_name LIMIT 5"""


def mean_aqi_top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten states with the highest mean AQI."""
    air = _t(spark, source_dir, "air_samples")
    means = air.groupBy("state_name").agg(F.avg("aqi").alias("mean_aqi"))
    return profiling.top_k(means, "mean_aqi", 10, "state_name")


MEAN_AQI_TOP_STATES_SQL = """SELECT state_name, avg(aqi) AS mean_aqi FROM air_samples
GROUP BY state_name ORDER BY mean_aqi DESC NULLS LAST, state_name LIMIT 10"""


def aqi_int_mean_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean AQI per state name and year of last change, truncated to an integer."""
    air = _t(spark, source_dir, "air_samples")
    return (air.groupBy("state_name", F.year("date_of_last_change").alias("year"))
            .agg(truncate_to_int(F.avg("aqi")).alias("aqi"), F.count(F.lit(1)).alias("rows")))


AQI_INT_MEAN_BY_STATE_YEAR_SQL = """SELECT state_name, CAST(year(date_of_last_change) AS INTEGER) AS year,
       CAST(trunc(avg(aqi)) AS INTEGER) AS aqi, count(*) AS rows FROM air_samples GROUP BY ALL"""


def sql_over_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """An analyst's SQL over a source: air rows per state and year."""
    return sql_on_views(spark, """
        SELECT state_name, year(to_date(date_local)) AS year, count(*) AS rows
        FROM {air} GROUP BY state_name, year(to_date(date_local))
        ORDER BY rows DESC, state_name, year""", air=_t(spark, source_dir, "air_samples"))


SQL_OVER_VIEWS_SQL = """SELECT state_name, CAST(year(CAST(date_local AS DATE)) AS INTEGER) AS year,
       count(*) AS rows FROM air_samples GROUP BY ALL ORDER BY rows DESC, state_name, year"""


def air_sample_with_replacement(spark: SparkSession, source_dir: str, fraction: float = 0.05,
                                seed: int = 42) -> DataFrame:
    """Seeded 5% sample of the air rows drawn with replacement."""
    air = _t(spark, source_dir, "air_samples")
    cols = ["state_code", "county_code", "site_num", "parameter_code", "date_local", "aqi",
            "state_name", "county_name", "date_of_last_change"]
    return cleaning.sample_rows(air, fraction, True, seed).select(*cols)


# ---------------------------------------------------------------- fires

def fires_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fire records per fire year."""
    fires = _t(spark, source_dir, "fire_records")
    return fires.groupBy(F.col("FIRE_YEAR").alias("fire_year")).agg(F.count(F.lit(1)).alias("fires"))


FIRES_PER_YEAR_SQL = "SELECT FIRE_YEAR AS fire_year, count(*) AS fires FROM fire_records GROUP BY 1"


def fire_cause_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year by cause counts of fires, every pair of the two domains, 0 where none."""
    fires = _t(spark, source_dir, "fire_records").select(
        F.col("FIRE_YEAR").alias("fire_year"), F.col("STAT_CAUSE_DESCR").alias("cause"))
    return profiling.crosstab_long(fires, "fire_year", "cause", "fires")


FIRE_CAUSE_BY_YEAR_SQL = """
WITH f AS (SELECT FIRE_YEAR AS fire_year, STAT_CAUSE_DESCR AS cause FROM fire_records
           WHERE FIRE_YEAR IS NOT NULL AND STAT_CAUSE_DESCR IS NOT NULL),
y AS (SELECT DISTINCT fire_year FROM f), c AS (SELECT DISTINCT cause FROM f),
n AS (SELECT fire_year, cause, count(*) AS fires FROM f GROUP BY ALL)
SELECT y.fire_year, c.cause, coalesce(n.fires, 0) AS fires FROM y CROSS JOIN c
LEFT JOIN n ON n.fire_year = y.fire_year AND n.cause = c.cause"""


def fire_sample_sizes_per_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (state, county) of the fires and the exact size of its 5% sample."""
    fires = _t(spark, source_dir, "fire_records").select(
        F.col("STATE").alias("state"), F.col("COUNTY").alias("county"))
    return cleaning.per_group_sample_size(fires, ["state", "county"], 0.05)


FIRE_SAMPLE_SIZES_PER_COUNTY_SQL = """SELECT STATE AS state, COUNTY AS county, count(*) AS group_rows,
       CAST(round_even(count(*) * 0.05, 0) AS BIGINT) AS sample_rows
FROM fire_records WHERE STATE IS NOT NULL AND COUNTY IS NOT NULL GROUP BY ALL"""


def fire_sample_per_county(spark: SparkSession, source_dir: str, fraction: float = 0.05,
                           seed: int = 42) -> DataFrame:
    """Seeded sample of fires within each (state, county), without replacement: exactly
    round-half-even(5% of the group) distinct rows of every group."""
    fires = _t(spark, source_dir, "fire_records")
    return cleaning.sample_per_group(fires, ["STATE", "COUNTY"], fraction, seed)


def staged_int_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged discovery and containment times as integers: '' -> -1, text via a number."""
    fires = _t(spark, source_dir, "fire_records")
    return fires.select("OBJECTID", int_or_sentinel("DISCOVERY_TIME").alias("discovery_time"),
                        int_or_sentinel("CONT_TIME").alias("cont_time"))


STAGED_INT_CAST_SQL = """SELECT OBJECTID,
  CASE WHEN DISCOVERY_TIME = '' THEN -1 ELSE TRY_CAST(trunc(TRY_CAST(DISCOVERY_TIME AS DOUBLE)) AS INTEGER) END AS discovery_time,
  CASE WHEN CONT_TIME = '' THEN -1 ELSE TRY_CAST(trunc(TRY_CAST(CONT_TIME AS DOUBLE)) AS INTEGER) END AS cont_time
FROM fire_records"""


def sequence_key_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive ids from 0 over the fires ordered by OBJECTID as text."""
    fires = _t(spark, source_dir, "fire_records").select("OBJECTID")
    return sequence_key(fires, ["OBJECTID"], start=0, name="id")


SEQUENCE_KEY_SQL = """SELECT OBJECTID, row_number() OVER (ORDER BY OBJECTID) - 1 AS id FROM fire_records"""


# ---------------------------------------------------------------- droughts

def county_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct drought (county, state) with the cleaned county and 'county-state' label."""
    d = _t(spark, source_dir, "drought_reports").select("county", "state").distinct()
    return d.select("county", "state", clean_county("county").alias("county_cleaned"),
                    join_label("county", "state").alias("label"))


COUNTY_LABELS_SQL = """SELECT county, state, trim(replace(county, ' County', '')) AS county_cleaned,
       county || '-' || state AS label FROM (SELECT DISTINCT county, state FROM drought_reports)"""


def drought_index_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each row's largest category share per state and release year."""
    d = _t(spark, source_dir, "drought_reports")
    return (d.groupBy("state", F.year("releaseDate").alias("year"))
            .agg(F.avg(row_greatest(*E.DROUGHT_CATEGORIES)).alias("index")))


DROUGHT_INDEX_BY_STATE_YEAR_SQL = """SELECT state, CAST(year(releaseDate) AS INTEGER) AS year,
       avg(greatest(NONE, D0, D1, D2, D3, D4)) AS "index" FROM drought_reports GROUP BY ALL"""


def drought_peak_by_county_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak of the row-wise largest share per county (FIPS) and release year."""
    d = _t(spark, source_dir, "drought_reports")
    return (d.groupBy(F.col("FIPS").alias("fips"), F.year("releaseDate").alias("year"))
            .agg(F.max(row_greatest(*E.DROUGHT_CATEGORIES)).alias("peak")))


DROUGHT_PEAK_BY_COUNTY_YEAR_SQL = """SELECT FIPS AS fips, CAST(year(releaseDate) AS INTEGER) AS year,
       max(greatest(NONE, D0, D1, D2, D3, D4)) AS peak FROM drought_reports GROUP BY ALL"""


def drought_rows_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """State by year counts of drought rows in long form (a pivot's non-empty cells)."""
    d = _t(spark, source_dir, "drought_reports")
    return (d.groupBy("state", F.year("releaseDate").alias("year"))
            .agg(F.count("state").alias("rows")))


DROUGHT_ROWS_BY_STATE_YEAR_SQL = """SELECT state, CAST(year(releaseDate) AS INTEGER) AS year,
       count(state) AS rows FROM drought_reports GROUP BY ALL"""


MATRIX_YEARS = range(2000, 2017)


def drought_state_year_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drought rows per state (line) and release year (column); rows of any other year are in
    ``other_years``. Cells without rows are NULL."""
    columns = [str(year) for year in MATRIX_YEARS]
    year = F.year("releaseDate").cast("string")
    d = _t(spark, source_dir, "drought_reports").select(
        "state", F.when(year.isin(columns), year).otherwise("other_years").alias("year"))
    return profiling.pivot_table(d, "state", "year", F.count(F.lit(1)), [*columns, "other_years"])


DROUGHT_STATE_YEAR_MATRIX_SQL = "SELECT state, " + ", ".join(
    f'nullif(count_if(year(releaseDate) = {year}), 0) AS "{year}"' for year in MATRIX_YEARS) + f""",
       nullif(count_if(coalesce(year(releaseDate) NOT BETWEEN {min(MATRIX_YEARS)} AND {max(MATRIX_YEARS)}, true)), 0) AS other_years
FROM drought_reports GROUP BY state"""


# ---------------------------------------------------------------- temperatures

def temperature_range_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, maximum and mean monthly temperature of each home state."""
    h = _home(spark, source_dir)
    t = nan_to_null("AverageTemperature")
    return h.groupBy("State").agg(F.min(t).alias("min_temp"), F.max(t).alias("max_temp"),
                                  F.avg(t).alias("mean_temp"))


TEMPERATURE_RANGE_BY_STATE_SQL = """SELECT State, min(AverageTemperature) AS min_temp,
       max(AverageTemperature) AS max_temp, avg(AverageTemperature) AS mean_temp
FROM state_temperatures WHERE Country = 'Arvenland' GROUP BY State"""


def temperature_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean temperature per home state and year, raw and state-mean imputed."""
    h = cleaning.impute_group_mean(_home(spark, source_dir), "State", "AverageTemperature", "_imp")
    return (h.groupBy("State", F.year("dt").alias("year"))
            .agg(F.avg(nan_to_null("AverageTemperature")).alias("mean_raw"),
                 F.avg("_imp").alias("mean_imputed")))


TEMPERATURE_BY_STATE_YEAR_SQL = """
WITH h AS (SELECT dt, CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS t, State
           FROM state_temperatures WHERE Country = 'Arvenland'),
m AS (SELECT State, avg(t) AS mt FROM h GROUP BY State)
SELECT State, CAST(year(dt) AS INTEGER) AS year, avg(t) AS mean_raw, avg(coalesce(t, mt)) AS mean_imputed
FROM h JOIN m USING (State) GROUP BY ALL"""


def missing_temperature_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-of-month dates between the home country's first and last month that a state
    lacks (rows with a NULL temperature count as present)."""
    h = _home(spark, source_dir).select("State", "dt")
    # The first day of a month on or after the smallest date.
    first = F.date_add(F.last_day(F.date_add(F.min("dt"), -1)), 1)
    bounds = h.agg(first.alias("lo"), F.max("dt").alias("hi")).where("lo <= hi").withColumn("_one", F.lit(1))
    states = h.select("State").distinct().withColumn("_one", F.lit(1))
    expected = (states.join(F.broadcast(bounds), "_one")
                .select("State", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("dt")))
    return expected.join(h, ["State", "dt"], "left_anti")


MISSING_TEMPERATURE_DATES_SQL = """
WITH h AS (SELECT State, dt FROM state_temperatures WHERE Country = 'Arvenland'),
b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM h),
e AS (SELECT s.State, CAST(g.dt AS DATE) AS dt FROM (SELECT DISTINCT State FROM h) s,
      b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(dt))
SELECT State, dt FROM e EXCEPT SELECT State, dt FROM h"""


def temperature_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home states' series with a 0.0 row for every missing day from 1 January of the
    first year to 1 January of the last."""
    h = _home(spark, source_dir).drop("Country")
    return cleaning.fill_date_gaps(h, "State", "dt", "AverageTemperature", fill=0.0)


TEMPERATURE_GAP_FILL_SQL = """
WITH h AS (SELECT dt, AverageTemperature, AverageTemperatureUncertainty, State
           FROM state_temperatures WHERE Country = 'Arvenland'),
b AS (SELECT make_date(CAST(min(year(dt)) AS INTEGER), 1, 1) AS lo,
             make_date(CAST(max(year(dt)) AS INTEGER), 1, 1) AS hi FROM h),
e AS (SELECT s.State, CAST(g.dt AS DATE) AS dt FROM (SELECT DISTINCT State FROM h) s,
      b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(dt)),
m AS (SELECT State, dt FROM e EXCEPT SELECT State, dt FROM h)
SELECT dt, AverageTemperature, AverageTemperatureUncertainty, State FROM h
UNION ALL SELECT dt, 0.0, NULL, State FROM m"""


# ---------------------------------------------------------------- extracts and exports

def environment_sample_extract(spark: SparkSession, source_dir: str,
                               sample_fraction: float | None = None, seed: int = 42) -> DataFrame:
    """Load the four sources with declared schemas, decode fire dates, optionally sample,
    and write working extracts: fires as one quoted CSV dataset (part files written in
    parallel), the others as Parquet."""
    out = new_work_folder(spark, "extract")
    fires = E.decode_fire_dates(_t(spark, source_dir, "fire_records"))
    air = _t(spark, source_dir, "air_samples")
    droughts = _t(spark, source_dir, "drought_reports").withColumn("county_cleaned", clean_county("county"))
    temps = _home(spark, source_dir)
    if sample_fraction is not None:
        fires = cleaning.sample_per_group(fires, ["STATE", "COUNTY"], sample_fraction, seed)
        air = cleaning.sample_rows(air, sample_fraction, True, seed)
        droughts = cleaning.sample_rows(droughts, sample_fraction, True, seed)
        temps = cleaning.sample_rows(temps, sample_fraction, True, seed)
    sinks.write_csv_quoted(fires, f"{out}/wildfires", quote_all=True)
    for name, df in (("airquality", air), ("droughts", droughts), ("temperatures", temps)):
        sinks.write_parquet(df, f"{out}/{name}")
    fire_schema = StructType([*FIRE_RECORDS.fields, StructField("DISCOVERY_DATE_converted", DateType()),
                              StructField("CONT_DATE_converted", DateType())])
    written = {
        "wildfires": spark.read.schema(fire_schema).option("header", "true").option("escape", '"')
                          .option("multiLine", "true").csv(f"{out}/wildfires"),
        "airquality": spark.read.parquet(f"{out}/airquality"),
        "droughts": spark.read.parquet(f"{out}/droughts"),
        "temperatures": spark.read.parquet(f"{out}/temperatures"),
    }
    result = None
    for name, df in written.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        result = one if result is None else result.unionByName(one)
    return result


ENVIRONMENT_SAMPLE_EXTRACT_SQL = """
SELECT 'wildfires' AS dataset, count(*) AS row_count FROM fire_records
UNION ALL SELECT 'airquality', count(*) FROM air_samples
UNION ALL SELECT 'droughts', count(*) FROM drought_reports
UNION ALL SELECT 'temperatures', count(*) FROM state_temperatures WHERE Country = 'Arvenland'"""


def environment_clean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile, clean, impute and export the four sources as one JSON-lines dataset each (and
    Parquet partitioned by period); returns rows exported and duplicates per dataset."""
    out = new_work_folder(spark, "export")
    raw = {"wildfires": _t(spark, source_dir, "fire_records"),
           "airquality": _t(spark, source_dir, "air_samples"),
           "droughts": _t(spark, source_dir, "drought_reports"),
           "temperatures": _t(spark, source_dir, "state_temperatures")}
    profile = None
    for name, df in raw.items():
        one = profiling.missing_fractions(df, 0.5, table=name)
        profile = one if profile is None else profile.unionByName(one)
    sinks.write_parquet(profile, f"{out}/profile_missing")
    sinks.write_parquet(duplicate_counts(raw), f"{out}/profile_duplicates")
    cleaned = {"wildfires": E.clean_wildfires(raw["wildfires"]),
               "airquality": E.clean_air_quality(raw["airquality"]),
               "droughts": E.clean_droughts(raw["droughts"]),
               "temperatures": E.clean_temperatures(raw["temperatures"], impute=True, gap_fill=False)}
    result = None
    for name, df in cleaned.items():
        bounded = name == "temperatures"  # one row per state and month
        sinks.write_partitioned(df, f"{out}/parquet/{name}", ["part_year", "part_month"],
                                num_partitions=int(spark.conf.get("spark.sql.shuffle.partitions"))
                                if bounded else None)
        stored = spark.read.parquet(f"{out}/parquet/{name}")
        sinks.write_json(stored, f"{out}/json/{name}")
        exported = spark.read.schema(stored.schema).json(f"{out}/json/{name}")
        n = exported.agg(F.count(F.lit(1)).alias("rows")).withColumn("_one", F.lit(1))
        d = profiling.count_duplicates(stored).withColumn("_one", F.lit(1))
        one = n.join(d, "_one").select(F.lit(name).alias("dataset"), "rows", "duplicates")
        result = one if result is None else result.unionByName(one)
    return result


def _export_sql() -> str:
    parts = []
    for name, sql in (("wildfires", CLEAN_WILDFIRES_SQL), ("airquality", CLEAN_AIR_QUALITY_SQL),
                      ("droughts", CLEAN_DROUGHTS_SQL), ("temperatures", CLEAN_TEMPERATURES_SQL)):
        parts.append(f"""SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql})) AS rows,
       (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM ({sql}) t GROUP BY t HAVING count(*) > 1))
         AS duplicates""")
    return "\nUNION ALL ".join(parts)


def duplicate_counts(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        one = profiling.count_duplicates(df).select(F.lit(name).alias("table"), "duplicates")
        out = one if out is None else out.unionByName(one)
    return out


def json_export_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned droughts written as JSON lines (null keys kept) and read back with
    the same schema; returns rows read and rows whose NONE was filled with -1.0."""
    out = new_work_folder(spark, "json-export")
    cleaned = E.clean_droughts(_t(spark, source_dir, "drought_reports"))
    sinks.write_json(cleaned, out)
    back = spark.read.schema(cleaned.schema).json(out)
    return back.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("NONE") == -1.0).alias("none_filled"))


JSON_EXPORT_ROUNDTRIP_SQL = """SELECT count(*) AS rows,
       count_if(NONE IS NULL OR isnan(NONE) OR NONE = -1.0) AS none_filled FROM drought_reports"""


ENVIRONMENT_CLEAN_EXPORT_SQL = _export_sql()
