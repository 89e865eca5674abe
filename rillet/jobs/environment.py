"""Environmental warehouse jobs: cleaned sources, dimensions, facts, the annual report,
the rerunnable warehouse build and its check and lost-row reports.

Functions take the session and the folder holding the raw source tables; jobs that
write put their tables under a fresh folder inside the shared checkpoint folder.
The ``*_SQL`` constants state results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillet import sinks
from rillet.operators import quality
from rillet.operators.cleaning import sample_per_group
from rillet.plans import environment as E
from rillet.session import new_work_folder
from rillet.schemas import AIR_SAMPLES, STATE_CODES
from rillet.sources.files import read_source_table

WAREHOUSE_TABLES = ["states_abbrv", "states_counties", "fips", "wildfires", "droughts",
                    "airquality", "temperatures", "annual_reports"]


@dataclass
class Sources:
    fires: DataFrame
    air: DataFrame
    droughts: DataFrame
    temps: DataFrame
    states: DataFrame


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The five environmental sources, each read with its declared schema."""
    def read(name: str) -> DataFrame:
        return read_source_table(spark, source_dir, name)

    return Sources(read("fire_records"), read("air_samples"), read("drought_reports"),
                   read("state_temperatures"), read("state_codes"))


def report_from_sources(src: Sources) -> DataFrame:
    """The annual report as one plan over the sources (dimensions and facts included)."""
    counties = E.states_counties_dim(src.fires)
    fips = E.fips_dim(src.fires, src.droughts)
    return E.annual_report(E.airquality_table(src.air, src.states, counties),
                           E.temperatures_table(src.temps),
                           E.wildfires_table(src.fires, fips, counties),
                           E.droughts_table(src.droughts, fips, counties), counties, src.states)


# ---------------------------------------------------------------- cleaned sources

def clean_wildfires(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned fires, written as Parquet partitioned by discovery year and month plus one
    JSON-lines copy keeping null keys; returns the Parquet table read back."""
    out = new_work_folder(spark, "clean-wildfires")
    cleaned = E.clean_wildfires(load_sources(spark, source_dir).fires)
    sinks.write_partitioned(cleaned, f"{out}/parquet", ["part_year", "part_month"])
    sinks.write_json(cleaned, f"{out}/json")
    return spark.read.parquet(f"{out}/parquet").select(*cleaned.columns)


CLEAN_WILDFIRES_SQL = """
SELECT OBJECTID, FOD_ID, FPA_ID, FIRE_YEAR, coalesce(DISCOVERY_DOY, '') AS DISCOVERY_DOY,
       coalesce(DISCOVERY_TIME, '') AS DISCOVERY_TIME, STAT_CAUSE_CODE, STAT_CAUSE_DESCR,
       coalesce(CONT_DOY, '') AS CONT_DOY, coalesce(CONT_TIME, '') AS CONT_TIME, FIRE_SIZE,
       FIRE_SIZE_CLASS, STATE, coalesce(COUNTY, '') AS COUNTY, coalesce(FIPS_CODE, '') AS FIPS_CODE,
       coalesce(FIPS_NAME, '') AS FIPS_NAME,
       DATE '1970-01-01' + CAST(floor(DISCOVERY_DATE - 2440587.5) AS INTEGER) AS DISCOVERY_DATE_converted,
       DATE '1970-01-01' + CAST(floor(CONT_DATE - 2440587.5) AS INTEGER) AS CONT_DATE_converted,
       CAST(year(DATE '1970-01-01' + CAST(floor(DISCOVERY_DATE - 2440587.5) AS INTEGER)) AS INTEGER) AS part_year,
       CAST(month(DATE '1970-01-01' + CAST(floor(DISCOVERY_DATE - 2440587.5) AS INTEGER)) AS INTEGER) AS part_month
FROM fire_records"""


def clean_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned air rows, written partitioned by the year and month of the last change."""
    out = new_work_folder(spark, "clean-airquality")
    cleaned = E.clean_air_quality(load_sources(spark, source_dir).air)
    sinks.write_partitioned(cleaned, out, ["part_year", "part_month"])
    return spark.read.parquet(out).select(*cleaned.columns)


def _clean_air_sql() -> str:
    cols = []
    for f in AIR_SAMPLES.fields:
        if f.name == "method_code":
            cols.append("coalesce(method_code, -1) AS method_code")
        elif f.dataType.simpleString() == "string":
            cols.append(f"coalesce({f.name}, '') AS {f.name}")
        else:
            cols.append(f.name)
    return ("SELECT " + ", ".join(cols) + ", CAST(year(date_of_last_change) AS INTEGER) AS part_year, "
            "CAST(month(date_of_last_change) AS INTEGER) AS part_month FROM air_samples")


CLEAN_AIR_QUALITY_SQL = _clean_air_sql()


def clean_droughts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned drought rows (county cleaned, format id dropped, period added, NONE filled)."""
    return E.clean_droughts(load_sources(spark, source_dir).droughts)


CLEAN_DROUGHTS_SQL = """
SELECT releaseDate, FIPS, county, state, coalesce(CASE WHEN isnan(NONE) THEN NULL ELSE NONE END, -1.0) AS NONE,
       D0, D1, D2, D3, D4, validStart, validEnd,
       trim(replace(county, ' County', '')) AS county_cleaned,
       CAST(year(releaseDate) AS INTEGER) AS part_year, CAST(month(releaseDate) AS INTEGER) AS part_month
FROM drought_reports"""


def clean_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country temperatures imputed by state mean, with period and -10000 sentinel."""
    return E.clean_temperatures(load_sources(spark, source_dir).temps)


CLEAN_TEMPERATURES_SQL = """
WITH h AS (SELECT dt, CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS t,
                  AverageTemperatureUncertainty, State
           FROM state_temperatures WHERE Country = 'Arvenland'),
m AS (SELECT State, avg(t) AS mt FROM h GROUP BY State)
SELECT dt, coalesce(t, -10000.0) AS AverageTemperature, AverageTemperatureUncertainty, h.State,
       coalesce(t, mt, -10000.0) AS average_temperature_imputed,
       CAST(year(dt) AS INTEGER) AS part_year, CAST(month(dt) AS INTEGER) AS part_month
FROM h JOIN m USING (State)"""


# ---------------------------------------------------------------- dimensions and facts

def state_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """States lookup: full name, abbreviation and an index 0..51."""
    return E.states_abbrv(load_sources(spark, source_dir).states)


def states_counties_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """(state, county) pairs of the fires with an index."""
    return E.states_counties_dim(load_sources(spark, source_dir).fires)


def fips_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """FIPS codes with fire names and drought 'county-state' labels, with an index."""
    src = load_sources(spark, source_dir)
    return E.fips_dim(src.fires, src.droughts)


def wildfires_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed wildfire fact with its county and FIPS ids."""
    src = load_sources(spark, source_dir)
    return E.wildfires_table(src.fires, E.fips_dim(src.fires, src.droughts),
                             E.states_counties_dim(src.fires))


def droughts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed drought fact with its FIPS and county ids."""
    src = load_sources(spark, source_dir)
    return E.droughts_table(src.droughts, E.fips_dim(src.fires, src.droughts),
                            E.states_counties_dim(src.fires))


def airquality_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air-quality fact with the county id, city, AQI and date of last change."""
    src = load_sources(spark, source_dir)
    return E.airquality_table(src.air, src.states, E.states_counties_dim(src.fires))


def temperatures_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-country monthly temperatures with state-mean imputation."""
    return E.temperatures_table(load_sources(spark, source_dir).temps)


TEMPERATURES_TABLE_SQL = """
WITH h AS (SELECT dt, CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS t, State
           FROM state_temperatures WHERE Country = 'Arvenland'),
m AS (SELECT State, avg(t) AS mt FROM h GROUP BY State)
SELECT dt, h.State AS state, coalesce(t, mt) AS average_temperature FROM h JOIN m USING (State)"""


def annual_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and year: mean AQI, mean temperature, fire count and drought index."""
    return report_from_sources(load_sources(spark, source_dir))


# Dimensions of the SQL statements: a county id is the (state, county) pair itself and a
# FIPS id the (code, name) pair, so the statements need no generated index.
_DIMS_SQL = """
sc AS (SELECT DISTINCT STATE AS state, COUNTY AS county FROM fire_records),
fp AS (SELECT DISTINCT CAST(TRY_CAST(TRY_CAST(FIPS_CODE AS DOUBLE) AS INTEGER) AS BIGINT) AS fips_code,
              FIPS_NAME AS fips_name FROM fire_records
       UNION ALL
       SELECT DISTINCT FIPS, county || '-' || state FROM drought_reports),
fpk AS (SELECT DISTINCT fips_code, fips_name FROM fp)"""

_FACTS_SQL = _DIMS_SQL + """,
wf AS (SELECT f.* FROM fire_records f
       JOIN sc ON f.STATE = sc.state AND f.COUNTY = sc.county
       JOIN fpk ON CAST(TRY_CAST(TRY_CAST(f.FIPS_CODE AS DOUBLE) AS INTEGER) AS BIGINT) = fpk.fips_code
               AND f.FIPS_NAME = fpk.fips_name),
dr AS (SELECT d.* FROM drought_reports d
       JOIN fpk ON d.FIPS = fpk.fips_code AND d.county || '-' || d.state = fpk.fips_name
       JOIN sc ON d.state = sc.state AND trim(replace(d.county, ' County', '')) = sc.county),
aq AS (SELECT a.*, s.abbr FROM air_samples a JOIN state_codes s ON a.state_name = s.state
       JOIN sc ON s.abbr = sc.state AND a.county_name = sc.county),
tt AS (SELECT dt, h.State AS state, coalesce(t, mt) AS average_temperature FROM
         (SELECT dt, CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS t, State
          FROM state_temperatures WHERE Country = 'Arvenland') h
       JOIN (SELECT State, avg(CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END) AS mt
             FROM state_temperatures WHERE Country = 'Arvenland' GROUP BY State) m USING (State))"""

WILDFIRES_WITHOUT_IDS_SQL = "WITH " + _FACTS_SQL + """
SELECT OBJECTID AS objectid, FOD_ID AS fod_id, FPA_ID AS fpa_id, FIRE_YEAR AS fire_year,
       DATE '1970-01-01' + CAST(floor(DISCOVERY_DATE - 2440587.5) AS INTEGER) AS discovery_date,
       CASE WHEN DISCOVERY_DOY = '' THEN -1 ELSE TRY_CAST(trunc(TRY_CAST(DISCOVERY_DOY AS DOUBLE)) AS INTEGER) END AS discovery_doy,
       CASE WHEN DISCOVERY_TIME = '' THEN -1 ELSE TRY_CAST(trunc(TRY_CAST(DISCOVERY_TIME AS DOUBLE)) AS INTEGER) END AS discovery_time,
       TRY_CAST(trunc(STAT_CAUSE_CODE) AS INTEGER) AS stat_cause_code, STAT_CAUSE_DESCR AS stat_cause_descr,
       DATE '1970-01-01' + CAST(floor(CONT_DATE - 2440587.5) AS INTEGER) AS cont_date,
       CASE WHEN CONT_DOY = '' THEN -1 ELSE TRY_CAST(trunc(TRY_CAST(CONT_DOY AS DOUBLE)) AS INTEGER) END AS cont_doy,
       CASE WHEN CONT_TIME = '' THEN -1 ELSE TRY_CAST(trunc(TRY_CAST(CONT_TIME AS DOUBLE)) AS INTEGER) END AS cont_time,
       FIRE_SIZE AS fire_size, FIRE_SIZE_CLASS AS fire_size_class
FROM wf"""

DROUGHTS_WITHOUT_IDS_SQL = "WITH " + _FACTS_SQL + """
SELECT releaseDate AS release_date, NONE AS none, D0 AS d0, D1 AS d1, D2 AS d2, D3 AS d3, D4 AS d4,
       validStart AS valid_start, validEnd AS valid_end FROM dr"""

AIRQUALITY_WITHOUT_IDS_SQL = "WITH " + _FACTS_SQL + """
SELECT city_name, aqi, date_of_last_change FROM aq"""

ANNUAL_REPORT_SQL = "WITH " + _FACTS_SQL + """,
a AS (SELECT abbr AS state, CAST(year(date_of_last_change) AS INTEGER) AS year,
             CAST(trunc(avg(aqi)) AS INTEGER) AS aqi FROM aq GROUP BY ALL),
t AS (SELECT s.abbr AS state, CAST(year(dt) AS INTEGER) AS year, avg(average_temperature) AS temperature
      FROM tt JOIN state_codes s ON tt.state = s.state GROUP BY ALL),
w AS (SELECT STATE AS state, FIRE_YEAR AS year, count(*) AS wildfires FROM wf GROUP BY ALL),
d AS (SELECT state, CAST(year(releaseDate) AS INTEGER) AS year,
             avg(greatest(NONE, D0, D1, D2, D3, D4)) AS droughts FROM dr GROUP BY ALL)
SELECT state, year, aqi, temperature, wildfires, droughts
FROM a JOIN t USING (state, year) JOIN w USING (state, year) JOIN d USING (state, year)
ORDER BY state, year"""


# ---------------------------------------------------------------- the warehouse build

# Staged tables whose month folders hold a bounded number of rows (one per state and
# month), so hashing the folders over all tasks cannot create a hot task.
BOUNDED_MONTHS = {"stage_temperatures"}


def _spread_months(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass
class BuildResult:
    root: str
    tables: dict[str, str]
    report: DataFrame
    checks: DataFrame
    lost_rows: DataFrame


def _rewrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` (replacing it) and continue from the written
    copy: the rest of the job reads stored data instead of recomputing lineage."""
    sinks.write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def build_environment(spark: SparkSession, source_dir: str, out: str,
                      sample_fraction: float | None = None, seed: int | None = None,
                      gap_fill: bool = False, impute: bool = True,
                      strict: bool = False) -> BuildResult:
    """Four raw sources -> cleaned staging tables, eight warehouse tables, a check report
    and a lost-row report, all under ``out``. Every table is replaced on a rerun, so
    running twice over the same inputs gives the same tables."""
    src = load_sources(spark, source_dir)
    fires = src.fires
    if sample_fraction is not None:
        if seed is None:
            raise ValueError("sampling needs a seed")
        fires = sample_per_group(fires, ["STATE", "COUNTY"], sample_fraction, seed)
        src = Sources(fires, src.air.sample(True, sample_fraction, seed),
                      src.droughts.sample(True, sample_fraction, seed),
                      src.temps.sample(True, sample_fraction, seed), src.states)
    staged = {
        "stage_wildfires": E.clean_wildfires(src.fires),
        "stage_airquality": E.clean_air_quality(src.air),
        "stage_droughts": E.clean_droughts(src.droughts),
        "stage_temperatures": E.clean_temperatures(src.temps, impute=impute, gap_fill=gap_fill),
    }
    paths = {}
    for name, df in staged.items():
        paths[name] = f"{out}/{name}"
        sinks.write_partitioned(df, paths[name], ["part_year", "part_month"],
                                num_partitions=_spread_months(spark) if name in BOUNDED_MONTHS else None)
        staged[name] = spark.read.parquet(paths[name])

    states = _rewrite(E.states_abbrv(src.states), f"{out}/states_abbrv")
    counties = _rewrite(E.states_counties_dim(src.fires), f"{out}/states_counties")
    fips = _rewrite(E.fips_dim(src.fires, src.droughts), f"{out}/fips")
    wildfires = _rewrite(E.wildfires_table(src.fires, fips, counties), f"{out}/wildfires")
    droughts = _rewrite(E.droughts_table(src.droughts, fips, counties), f"{out}/droughts")
    airquality = _rewrite(E.airquality_table(src.air, src.states, counties), f"{out}/airquality")
    temperatures = _rewrite(E.temperatures_table(src.temps, impute=impute, gap_fill=gap_fill), f"{out}/temperatures")
    report = _rewrite(E.annual_report(airquality, temperatures, wildfires, droughts, counties,
                                      src.states), f"{out}/annual_reports").orderBy("state", "year")
    tables = {"states_abbrv": states, "states_counties": counties, "fips": fips,
              "wildfires": wildfires, "droughts": droughts, "airquality": airquality,
              "temperatures": temperatures, "annual_reports": report}
    paths.update({name: f"{out}/{name}" for name in tables})

    checks_in = {**tables, **{k: staged[k] for k in ("stage_wildfires", "stage_droughts", "stage_airquality")}}
    checks = warehouse_checks(checks_in)
    checks = _rewrite(checks, f"{out}/check_report")
    lost = _rewrite(lost_rows(src, wildfires, droughts, airquality), f"{out}/lost_rows")
    if strict:
        quality.enforce(checks)
    return BuildResult(out, paths, report, checks, lost)


def warehouse_checks(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """Twelve checks: eleven tables not empty, the state lookup holding 52 distinct rows."""
    order = ["states_abbrv", "states_counties", "fips", "wildfires", "droughts", "airquality",
             "temperatures", "annual_reports", "stage_wildfires", "stage_droughts", "stage_airquality"]
    checks = [quality.not_empty(t) for t in order]
    checks.append(quality.row_count_is("states_abbrv", 52, distinct=True))
    return quality.run_checks({t: tables[t] for t in order}, checks, strict=strict)


def lost_rows(src: Sources, wildfires: DataFrame, droughts: DataFrame,
              airquality: DataFrame) -> DataFrame:
    """Rows of each source that resolve to no county id and so vanish from the warehouse."""
    pairs = [("wildfires", src.fires, wildfires), ("droughts", src.droughts, droughts),
             ("airquality", src.air, airquality)]
    out = None
    for name, raw, kept in pairs:
        a = raw.agg(F.count(F.lit(1)).alias("input_rows")).withColumn("_one", F.lit(1))
        b = kept.agg(F.count(F.lit(1)).alias("kept_rows")).withColumn("_one", F.lit(1))
        row = a.join(b, "_one").select(F.lit(name).alias("source"), "input_rows", "kept_rows",
                                       (F.col("input_rows") - F.col("kept_rows")).alias("lost_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def environment_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerunnable warehouse build; returns the annual report as written."""
    result = build_environment(spark, source_dir, new_work_folder(spark, "environment"))
    return result.report


ENVIRONMENT_WAREHOUSE_BUILD_SQL = ANNUAL_REPORT_SQL


def environment_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve warehouse checks after a build."""
    return build_environment(spark, source_dir, new_work_folder(spark, "environment")).checks


ENVIRONMENT_QUALITY_REPORT_SQL = "WITH " + _FACTS_SQL + """,
counts AS (
  SELECT 'states_abbrv' AS t, (SELECT count(*) FROM state_codes) AS n
  UNION ALL SELECT 'states_counties', (SELECT count(*) FROM sc)
  UNION ALL SELECT 'fips', (SELECT count(*) FROM fp)
  UNION ALL SELECT 'wildfires', (SELECT count(*) FROM wf)
  UNION ALL SELECT 'droughts', (SELECT count(*) FROM dr)
  UNION ALL SELECT 'airquality', (SELECT count(*) FROM aq)
  UNION ALL SELECT 'temperatures', (SELECT count(*) FROM tt)
  UNION ALL SELECT 'annual_reports', (SELECT count(*) FROM (""" + ANNUAL_REPORT_SQL.replace("WITH ", "WITH ", 1) + """))
  UNION ALL SELECT 'stage_wildfires', (SELECT count(*) FROM fire_records)
  UNION ALL SELECT 'stage_droughts', (SELECT count(*) FROM drought_reports)
  UNION ALL SELECT 'stage_airquality', (SELECT count(*) FROM air_samples))
SELECT t AS "table", 'not_empty' AS "check", n AS observed, n <> 0 AS passed FROM counts
UNION ALL SELECT 'states_abbrv', 'row_count', count(*), count(*) = 52 FROM (SELECT DISTINCT * FROM state_codes)"""


def lost_rows_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source lost to unmatched counties."""
    src = load_sources(spark, source_dir)
    counties, fips = E.states_counties_dim(src.fires), E.fips_dim(src.fires, src.droughts)
    return lost_rows(src, E.wildfires_table(src.fires, fips, counties),
                     E.droughts_table(src.droughts, fips, counties),
                     E.airquality_table(src.air, src.states, counties))


LOST_ROWS_BY_SOURCE_SQL = "WITH " + _FACTS_SQL + """
SELECT 'wildfires' AS source, (SELECT count(*) FROM fire_records) AS input_rows, (SELECT count(*) FROM wf) AS kept_rows,
       (SELECT count(*) FROM fire_records) - (SELECT count(*) FROM wf) AS lost_rows
UNION ALL SELECT 'droughts', (SELECT count(*) FROM drought_reports), (SELECT count(*) FROM dr),
       (SELECT count(*) FROM drought_reports) - (SELECT count(*) FROM dr)
UNION ALL SELECT 'airquality', (SELECT count(*) FROM air_samples), (SELECT count(*) FROM aq),
       (SELECT count(*) FROM air_samples) - (SELECT count(*) FROM aq)"""


def catalog_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a build, every warehouse table's columns with type and position, listed from
    the catalog the tables are registered in."""
    result = build_environment(spark, source_dir, new_work_folder(spark, "environment"))
    namespace = "warehouse_" + result.root.rstrip("/").rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{result.root}/catalog'")
    for name in WAREHOUSE_TABLES:
        spark.catalog.createTable(f"{namespace}.{name}", path=result.tables[name], source="parquet")
    rows = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary:  # views of the session are listed as well
            continue
        for i, c in enumerate(spark.catalog.listColumns(f"{namespace}.{t.name}")):
            rows.append((t.name, c.name, c.dataType, i))
    for name in WAREHOUSE_TABLES:  # the tables' files are the build's and stay
        spark.sql(f"DROP TABLE `{namespace}`.`{name}`")
    spark.sql(f"DROP DATABASE `{namespace}`")
    return spark.createDataFrame(rows, "table string, column string, data_type string, position int")


def reset_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the warehouse namespace and tables, truncate them and drop them again;
    returns the tables seen after each step."""
    schema = StructType([StructField("index", LongType()), *STATE_CODES.fields])
    src = load_sources(spark, source_dir)
    root = new_work_folder(spark, "reset")
    namespace = "reset_" + root.rsplit("-", 1)[-1]
    created = sinks.reset_tables(spark, namespace, {"states_abbrv": schema}, root, "create")
    E.states_abbrv(src.states).write.insertInto(f"`{namespace}`.`states_abbrv`")
    filled = spark.table(f"`{namespace}`.`states_abbrv`").count()
    truncated = sinks.reset_tables(spark, namespace, {"states_abbrv": schema}, root, "truncate")
    emptied = spark.table(f"`{namespace}`.`states_abbrv`").count()
    dropped = sinks.reset_tables(spark, namespace, {"states_abbrv": schema}, root, "drop")
    rows = [("create", ",".join(created), filled), ("truncate", ",".join(truncated), emptied),
            ("drop", ",".join(dropped), 0)]
    return spark.createDataFrame(rows, "step string, tables string, rows bigint")
