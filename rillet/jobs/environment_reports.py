"""Reports over the environmental sources: air quality on fire days, the effect of the
warehouse's switches, and an annual report kept up to date from changed air rows.

Functions take the session and the folder holding the source tables. The ``*_SQL``
constants state the same results in plain SQL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet import sinks
from rillet.functions.text import clean_county
from rillet.jobs.environment import ANNUAL_REPORT_SQL, Sources, build_environment, load_sources
from rillet.jobs.profiles import TEMPERATURE_GAP_FILL_SQL
from rillet.operators.joins import bounded_broadcast
from rillet.plans import environment as E
from rillet.session import new_work_folder
from rillet.sources.files import read_source_table


# ---------------------------------------------------------------- fire days

def fire_day_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: air rows and their mean AQI on days when a fire burned in the county, and on
    all other days.

    A fire burns from its discovery to its containment, or on the day of discovery if the
    containment is missing or earlier. Air rows are added up per county and day, and fires
    to the latest end per county and first day. In day order, a fire burns as long as the
    latest end so far has not passed, so no fire is matched with every day it lasts."""
    states = read_source_table(spark, source_dir, "state_codes")
    names = bounded_broadcast(states.select(F.col("state").alias("state_name"), F.col("abbr").alias("state")))
    day = F.when(F.col("date_local").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("date_local").try_cast("date"))
    air = (read_source_table(spark, source_dir, "air_samples").select("state_name", F.col("county_name").alias("county"), day.alias("day"), "aqi")
           .where(F.col("day").isNotNull() & F.col("aqi").isNotNull()).join(names, "state_name")
           .groupBy("state", "county", "day").agg(F.count(F.lit(1)).alias("rows"), F.sum("aqi").alias("aqi")))
    fires = (E.decode_fire_dates(read_source_table(spark, source_dir, "fire_records"))
             .where(F.col("STATE").isNotNull() & F.col("COUNTY").isNotNull())
             .groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county"), F.col("DISCOVERY_DATE_converted").alias("day"))
             .agg(F.max(F.greatest("DISCOVERY_DATE_converted", "CONT_DATE_converted")).alias("burns_until")))
    so_far = Window.partitionBy("state", "county").orderBy("day")  # the same day's fires count
    on_fire = F.coalesce(F.max("burns_until").over(so_far) >= F.col("day"), F.lit(False))
    days = air.unionByName(fires, allowMissingColumns=True).withColumn("fire", on_fire).where(F.col("rows").isNotNull())

    def total(column: str, fire: bool) -> F.Column:
        return F.sum(F.when(F.col("fire") == F.lit(fire), F.col(column)))

    return days.groupBy("state").agg(
        F.coalesce(total("rows", True), F.lit(0)).alias("fire_rows"), (total("aqi", True) / total("rows", True)).alias("fire_aqi"),
        F.coalesce(total("rows", False), F.lit(0)).alias("other_rows"), (total("aqi", False) / total("rows", False)).alias("other_aqi"))


FIRE_DAY_AIR_QUALITY_SQL = """
WITH f AS (SELECT STATE, COUNTY, DATE '1970-01-01' + CAST(floor(DISCOVERY_DATE - 2440587.5) AS INTEGER) AS d,
                  DATE '1970-01-01' + CAST(floor(CONT_DATE - 2440587.5) AS INTEGER) AS c FROM fire_records),
a AS (SELECT s.abbr, a.county_name, a.aqi, TRY_CAST(a.date_local AS DATE) AS day
      FROM air_samples a JOIN state_codes s ON a.state_name = s.state
      WHERE a.aqi IS NOT NULL AND regexp_full_match(a.date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(a.date_local AS DATE) IS NOT NULL),
b AS (SELECT *, EXISTS (SELECT 1 FROM f WHERE f.STATE = a.abbr AND f.COUNTY = a.county_name AND a.day >= f.d
                          AND a.day <= greatest(f.d, coalesce(f.c, f.d))) AS fire FROM a)
SELECT abbr AS state, count_if(fire) AS fire_rows, avg(aqi) FILTER (fire) AS fire_aqi,
       count_if(NOT fire) AS other_rows, avg(aqi) FILTER (NOT fire) AS other_aqi FROM b GROUP BY abbr"""


# ---------------------------------------------------------------- switches

SWITCH_SETTINGS = {"plain": {"gap_fill": False, "impute": False}, "gap_fill": {"gap_fill": True, "impute": False},
                   "impute": {"gap_fill": False, "impute": True}}


def warehouse_switch_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse under each setting of gap fill and imputation, and describe each
    temperatures table: rows, missing temperatures and mean temperature per state."""
    out = new_work_folder(spark, "switches")
    result = None
    for setting, switches in SWITCH_SETTINGS.items():
        built = build_environment(spark, source_dir, f"{out}/{setting}", **switches)
        one = (spark.read.parquet(built.tables["temperatures"]).groupBy("state")
               .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("average_temperature").isNull()).alias("missing"),
                    F.avg("average_temperature").alias("mean_temperature"))
               .select(F.lit(setting).alias("setting"), "*"))
        result = one if result is None else result.unionByName(one)
    return result


WAREHOUSE_SWITCH_COMPARISON_SQL = f"""
WITH h AS (SELECT State, CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS t
           FROM state_temperatures WHERE Country = 'Arvenland'),
g AS (SELECT State, CASE WHEN isnan(AverageTemperature) THEN NULL ELSE AverageTemperature END AS t
      FROM ({TEMPERATURE_GAP_FILL_SQL})),
i AS (SELECT State, coalesce(t, avg(t) OVER (PARTITION BY State)) AS t FROM h),
runs AS (SELECT 'plain' AS setting, * FROM h UNION ALL SELECT 'gap_fill', * FROM g UNION ALL SELECT 'impute', * FROM i)
SELECT setting, State AS state, count(*) AS row_count, count(*) - count(t) AS missing, avg(t) AS mean_temperature
FROM runs GROUP BY ALL"""


# ---------------------------------------------------------------- refreshed annual report

def start_annual_report(src: Sources, root: str, before: date) -> None:
    """Build the annual report under ``root`` from the air rows changed before a day.

    Beside the report, the county dimension, the other sources' measures and the AQI totals
    are stored, so that later runs read only new air rows."""
    spark = src.fires.sparkSession
    sinks.write_parquet(E.states_counties_dim(src.fires), f"{root}/states_counties")
    counties = spark.read.parquet(f"{root}/states_counties")
    fips = E.fips_dim(src.fires, src.droughts).checkpoint()
    sinks.write_parquet(E.other_measures(E.temperatures_table(src.temps), E.wildfires_table(src.fires, fips, counties),
                                         E.droughts_table(src.droughts, fips, counties), counties, src.states),
                        f"{root}/other_measures")
    _take_in(src.air.where(F.col("date_of_last_change") < F.lit(before)), src.states, root, "first")


def refresh_annual_report(air: DataFrame, states: DataFrame, root: str, since: date) -> None:
    """Take in the air rows changed since a day and update the stored report.

    The totals of a run replace those of an earlier run with the same ``since``, so it can be
    repeated. Days must not overlap with those of other runs."""
    _take_in(air.where(F.col("date_of_last_change") >= F.lit(since)), states, root, since.isoformat())


def _take_in(air: DataFrame, states: DataFrame, root: str, run: str) -> None:
    spark = air.sparkSession
    counties = spark.read.parquet(f"{root}/states_counties")
    totals = E.aqi_totals(E.airquality_table(air, states, counties), counties)
    sinks.write_parquet(totals, f"{root}/aqi_totals/run={run}")
    report = E.report_from_totals(spark.read.parquet(f"{root}/aqi_totals"), spark.read.parquet(f"{root}/other_measures"))
    sinks.write_parquet(report, f"{root}/annual_reports")


def annual_report_refresh(spark: SparkSession, source_dir: str, changed: date = date(2010, 7, 1)) -> DataFrame:
    """The annual report after a first build from the air rows changed before a day and a
    refresh with those changed since."""
    root = new_work_folder(spark, "annual-report")
    src = load_sources(spark, source_dir)
    start_annual_report(src, root, changed)
    refresh_annual_report(src.air, src.states, root, changed)
    return spark.read.parquet(f"{root}/annual_reports")


ANNUAL_REPORT_REFRESH_SQL = ANNUAL_REPORT_SQL


# ---------------------------------------------------------------- fires and droughts

DROUGHT_CLASSES = ["D0", "D1", "D2", "D3", "D4"]


def fires_by_drought(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and size of each state's fires by the drought last reported for their county.

    The drought is the deepest class that covers any of the county: 'none' if none does, and
    'unknown' for a fire without an earlier report. Fires are added up per county and day, and
    reports to the deepest class per county and week, before they meet in day order."""
    fires = (E.decode_fire_dates(read_source_table(spark, source_dir, "fire_records"))
             .groupBy(F.col("STATE").alias("state"), F.col("COUNTY").alias("county"), F.col("DISCOVERY_DATE_converted").alias("day"))
             .agg(F.count("*").alias("fires"), F.sum("FIRE_SIZE").alias("acres")))
    deepest = F.greatest(*[F.when(F.col(c) > 0, i + 1).otherwise(0) for i, c in enumerate(DROUGHT_CLASSES)])
    reports = (read_source_table(spark, source_dir, "drought_reports")
               .groupBy("state", clean_county("county").alias("county"), F.col("validStart").alias("day"))
               .agg(F.max(deepest).alias("depth")).where("state IS NOT NULL AND county IS NOT NULL AND day IS NOT NULL"))
    # Rows of the same day count as well: a window over a range takes in all of them.
    before = Window.partitionBy("state", "county").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    report = F.when(F.col("state").isNotNull() & F.col("county").isNotNull() & F.col("day").isNotNull(),
                    F.max(F.when(F.col("depth").isNotNull(), F.struct(F.col("day").alias("start"), "depth"))).over(before))
    matched = (fires.unionByName(reports, allowMissingColumns=True).withColumn("report", report).where("fires IS NOT NULL")
               .withColumn("age", F.date_diff("day", "report.start") * F.col("fires")))
    names = F.array(*[F.lit(name) for name in ("none", *DROUGHT_CLASSES)])
    drought = F.coalesce(F.get(names, F.col("report.depth")), F.lit("unknown"))
    return (matched.groupBy("state", drought.alias("drought"))
            .agg(F.sum("fires").alias("fires"), F.sum("acres").alias("acres"), (F.sum("age") / F.sum("fires")).alias("report_age")))


FIRES_BY_DROUGHT_SQL = """
WITH f AS (SELECT STATE AS state, COUNTY AS county, FIRE_SIZE,
                  DATE '1970-01-01' + CAST(floor(DISCOVERY_DATE - 2440587.5) AS INTEGER) AS day FROM fire_records),
r AS (SELECT state, trim(replace(county, ' County', '')) AS county, CAST(validStart AS DATE) AS start,
             max(CASE WHEN D4 > 0 THEN 5 WHEN D3 > 0 THEN 4 WHEN D2 > 0 THEN 3 WHEN D1 > 0 THEN 2 WHEN D0 > 0 THEN 1 ELSE 0 END) AS depth
      FROM drought_reports GROUP BY ALL)
SELECT f.state, coalesce(['none', 'D0', 'D1', 'D2', 'D3', 'D4'][r.depth + 1], 'unknown') AS drought, count(*) AS fires,
       sum(f.FIRE_SIZE) AS acres, avg(CAST(f.day - r.start AS DOUBLE)) AS report_age
FROM f ASOF LEFT JOIN r ON f.state = r.state AND f.county = r.county AND f.day >= r.start GROUP BY 1, 2"""


# ---------------------------------------------------------------- fire outlook

# Weight of a year against the following one, and of the common seasons against a state's own.
YEAR_WEIGHT, COMMON_SEASONS = 0.95, 200.0


def forecast_fires(fires: DataFrame, year: int) -> DataFrame:
    """Expected fires per state and month of ``year``, learned from the fires of earlier years.

    ``fires`` has ``state, day``. A state's yearly number is the mean of its years, later ones
    weighing more. It is spread over the months as the state's own fires were, blended with the
    seasons of all states so that states with few fires get sensible ones too."""
    past = (fires.where(F.col("day") < F.lit(date(year, 1, 1))).groupBy("state", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.count("*").alias("n")))
    first = past.agg(F.min("year").alias("first"))  # one row
    weight = F.pow(F.lit(YEAR_WEIGHT), F.lit(year - 1) - F.col("year"))
    all_weights = (1 - F.pow(F.lit(YEAR_WEIGHT), F.lit(year) - F.col("first"))) / (1 - YEAR_WEIGHT)
    states = past.groupBy("state").agg(F.sum("n").alias("fires"), F.sum(F.col("n") * weight).alias("weighted"))
    states = states.join(F.broadcast(first)).select("state", "fires", (F.col("weighted") / all_weights).alias("yearly"),
                                                    F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    own = past.groupBy("state", "month").agg(F.sum("n").alias("own"))
    common = past.groupBy("month").agg(F.sum("n").alias("common"))
    total = past.agg(F.sum("n").alias("total"))
    share = ((F.coalesce("own", F.lit(0)) + COMMON_SEASONS * F.coalesce("common", F.lit(0)) / F.col("total"))
             / (F.col("fires") + COMMON_SEASONS))
    matched = F.col("states.state").eqNullSafe(F.col("own.state")) & (F.col("states.month") == F.col("own.month"))
    return (states.alias("states").join(own.alias("own"), matched, "left").select("states.*", "own")
            .join(F.broadcast(common), "month", "left").join(F.broadcast(total))  # twelve rows and one
            .select("state", "month", (F.col("yearly") * share).alias("forecast")))


def fire_outlook(spark: SparkSession, source_dir: str, year: int = 2015) -> DataFrame:
    """Forecast and actual number of fires per state and month of a year."""
    fires = E.decode_fire_dates(read_source_table(spark, source_dir, "fire_records")).select(
        F.col("STATE").alias("state"), F.col("DISCOVERY_DATE_converted").alias("day"))
    actual = (fires.where(F.year("day") == year).groupBy(F.col("state").alias("in_state"), F.month("day").alias("in_month"))
              .agg(F.count("*").alias("actual")))
    return (forecast_fires(fires, year)
            .join(actual, F.col("state").eqNullSafe(F.col("in_state")) & (F.col("month") == F.col("in_month")), "left")
            .select("state", "month", "forecast", F.coalesce("actual", F.lit(0)).alias("actual")))
