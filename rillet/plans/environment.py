"""Environmental warehouse: wildfires, air quality, droughts and temperatures, cleaned,
keyed by county and rolled up per state and year.

Sources are cleaned first (dates decoded, periods added, sentinels and blanks
filled), then two county dimensions are built from the fires: ``states_counties``
(state abbreviation, county) and ``fips`` (code and name from fires plus code and
'county-state' label from droughts). Facts carry the surrogate ids of both; rows
whose county resolves to no id are dropped, and ``lost_rows`` counts them. The
annual report keeps only (state, year) pairs present in all four sources.

Dimensions are small (bounded by the number of counties), so they are replicated
to executors after a size check; facts are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.numbers import int_or_sentinel, text_to_int, truncate_to_int
from rillet.functions.text import clean_county, join_label, nan_to_null, row_greatest
from rillet.functions.time import from_julian_day
from rillet.operators.cleaning import (add_period_columns, fill_date_gaps, fill_sentinels,
                                       fill_strings, impute_group_mean, sample_rows)
from rillet.operators.joins import bounded_broadcast
from rillet.operators.keys import sequence_key

HOME_COUNTRY = "Arvenland"
DROUGHT_CATEGORIES = ["NONE", "D0", "D1", "D2", "D3", "D4"]
MISSING_TEMPERATURE = -10000.0
# Upper bound on rows of a county-level dimension for it to be replicated to executors.
DIMENSION_BROADCAST_ROWS = 1_000_000

# Fire columns that are mostly empty names and codes; the cleaned table drops them.
FIRE_NAME_COLUMNS = ["FIRE_CODE", "FIRE_NAME", "ICS_209_INCIDENT_NUMBER", "ICS_209_NAME",
                     "MTBS_ID", "MTBS_FIRE_NAME", "COMPLEX_NAME"]


# ---------------------------------------------------------------- cleaning

def decode_fire_dates(raw: DataFrame) -> DataFrame:
    """Adds the two Julian day columns decoded to dates (NULL stays NULL)."""
    return raw.withColumns({
        "DISCOVERY_DATE_converted": from_julian_day("DISCOVERY_DATE"),
        "CONT_DATE_converted": from_julian_day("CONT_DATE"),
    })


def clean_wildfires(raw: DataFrame) -> DataFrame:
    """Decode both Julian dates, drop nine columns, add the discovery period and blank
    NULL strings (numbers keep NULL)."""
    decoded = decode_fire_dates(raw).drop(*FIRE_NAME_COLUMNS, "DISCOVERY_DATE", "CONT_DATE")
    return fill_strings(add_period_columns(decoded, "DISCOVERY_DATE_converted"))


def clean_air_quality(raw: DataFrame) -> DataFrame:
    """Add the period of the last change, fill a missing method code with -1 and blank
    NULL strings; AQI is not imputed."""
    with_period = add_period_columns(raw, "date_of_last_change")
    return fill_strings(fill_sentinels(with_period, {"method_code": -1}))


def clean_droughts(raw: DataFrame) -> DataFrame:
    """Add the cleaned county, drop the format id, add the release period, fill a
    missing NONE with -1.0 and blank NULL strings."""
    out = (raw.withColumn("county_cleaned", clean_county("county"))
           .drop("domStatisticFormatID"))
    out = add_period_columns(out, "releaseDate")
    return fill_strings(fill_sentinels(out, {"NONE": -1.0}))


def clean_temperatures(raw: DataFrame, country: str = HOME_COUNTRY, impute: bool = True,
                       gap_fill: bool = False, sample_fraction: float | None = None,
                       seed: int | None = None) -> DataFrame:
    """Home-country monthly temperatures, in order: keep the country, drop the column,
    optionally sample and fill date gaps, impute by the state's mean, add the period
    and put -10000.0 where a value is still missing.

    When gaps are filled together with imputation the new rows hold NULL, so they take
    the state's mean instead of pulling it towards zero.
    """
    home = raw.where(F.col("Country") == F.lit(country)).drop("Country")
    if sample_fraction is not None:
        if seed is None:
            raise ValueError("sampling needs a seed")
        home = sample_rows(home, sample_fraction, True, seed)
    if gap_fill:
        home = fill_date_gaps(home, "State", "dt", "AverageTemperature",
                              fill=None if impute else 0.0)
    if impute:
        home = impute_group_mean(home, "State", "AverageTemperature", "average_temperature_imputed")
    else:
        home = home.withColumn("average_temperature_imputed", F.col("AverageTemperature"))
    home = add_period_columns(home, "dt")
    return fill_sentinels(home, {"AverageTemperature": MISSING_TEMPERATURE,
                                 "average_temperature_imputed": MISSING_TEMPERATURE})


# ---------------------------------------------------------------- dimensions

def states_abbrv(state_codes: DataFrame) -> DataFrame:
    """State lookup with an index 0..n-1 (ordered by state name)."""
    return sequence_key(state_codes.select("state", "abbr"), ["state"], start=0,
                        name="index").select("index", "state", "abbr")


def states_counties_dim(fires: DataFrame) -> DataFrame:
    """Distinct (state, county) pairs of the fires, NULL county included, index 0..n-1."""
    pairs = fires.select(F.col("STATE").alias("state"), F.col("COUNTY").alias("county")).distinct()
    return sequence_key(pairs, [F.col("state").asc_nulls_first(), F.col("county").asc_nulls_first()],
                        start=0, name="index").select("index", "state", "county")


def fips_dim(fires: DataFrame, droughts: DataFrame) -> DataFrame:
    """Distinct (code, name) of fires plus distinct (code, 'county-state') of droughts
    (raw county text), unioned without deduplication across the two; index 0..n-1."""
    from_fires = fires.select(text_to_int("FIPS_CODE").cast("long").alias("fips_code"),
                              F.col("FIPS_NAME").alias("fips_name")).distinct()
    from_droughts = droughts.select(F.col("FIPS").cast("long").alias("fips_code"),
                                    join_label("county", "state").alias("fips_name")).distinct()
    both = from_fires.withColumn("_src", F.lit(0)).unionByName(from_droughts.withColumn("_src", F.lit(1)))
    keyed = sequence_key(both, ["_src", F.col("fips_code").asc_nulls_first(),
                                F.col("fips_name").asc_nulls_first()], start=0, name="index")
    return keyed.select("index", "fips_code", "fips_name")


def _state_names(state_codes: DataFrame) -> DataFrame:
    """One abbreviation per state name, replicated after a size check."""
    names = state_codes.select(F.col("state").alias("_name"), F.col("abbr").alias("_abbr"))
    return bounded_broadcast(names.dropDuplicates(["_name"]), DIMENSION_BROADCAST_ROWS)


def _lookup(dim: DataFrame, keys: list[str], index_name: str) -> DataFrame:
    """Dimension reduced to one id per key (the lowest), replicated after a size check."""
    one = dim.groupBy(*keys).agg(F.min("index").alias(index_name))
    return bounded_broadcast(one, DIMENSION_BROADCAST_ROWS)


# ---------------------------------------------------------------- facts

def wildfires_table(fires: DataFrame, fips: DataFrame, counties: DataFrame) -> DataFrame:
    """Typed fires with the ids of their county and FIPS code, each in its own column.
    Fires whose (state, county) or (code, name) has no id are dropped."""
    c = _lookup(counties.select("index", F.col("state").alias("_st"), F.col("county").alias("_co")),
                ["_st", "_co"], "state_county")
    f = _lookup(fips.select("index", F.col("fips_code").alias("_fc"), F.col("fips_name").alias("_fn")),
                ["_fc", "_fn"], "fips_id")
    joined = (fires.join(c, (fires["STATE"] == c["_st"]) & (fires["COUNTY"] == c["_co"]), "inner")
              .join(f, (text_to_int(fires["FIPS_CODE"]).cast("long") == f["_fc"])
                    & (fires["FIPS_NAME"] == f["_fn"]), "inner"))
    return joined.select(
        F.col("OBJECTID").alias("objectid"), F.col("FOD_ID").alias("fod_id"),
        F.col("FPA_ID").alias("fpa_id"), F.col("FIRE_YEAR").cast("int").alias("fire_year"),
        from_julian_day("DISCOVERY_DATE").alias("discovery_date"),
        int_or_sentinel("DISCOVERY_DOY").alias("discovery_doy"),
        int_or_sentinel("DISCOVERY_TIME").alias("discovery_time"),
        F.col("STAT_CAUSE_CODE").try_cast("int").alias("stat_cause_code"),
        F.col("STAT_CAUSE_DESCR").alias("stat_cause_descr"),
        from_julian_day("CONT_DATE").alias("cont_date"),
        int_or_sentinel("CONT_DOY").alias("cont_doy"),
        int_or_sentinel("CONT_TIME").alias("cont_time"),
        F.col("FIRE_SIZE").alias("fire_size"), F.col("FIRE_SIZE_CLASS").alias("fire_size_class"),
        F.col("state_county").cast("long"), F.col("fips_id").cast("long"))


def droughts_table(droughts: DataFrame, fips: DataFrame, counties: DataFrame) -> DataFrame:
    """Typed drought rows: FIPS id from (FIPS, raw 'county-state'), county id from
    (state, cleaned county); rows matching either not are dropped, repeats stay."""
    c = _lookup(counties.select("index", F.col("state").alias("_st"), F.col("county").alias("_co")),
                ["_st", "_co"], "state_county")
    f = _lookup(fips.select("index", F.col("fips_code").alias("_fc"), F.col("fips_name").alias("_fn")),
                ["_fc", "_fn"], "fips_id")
    joined = (droughts
              .join(f, (droughts["FIPS"] == f["_fc"])
                    & (join_label(droughts["county"], droughts["state"]) == f["_fn"]), "inner")
              .join(c, (droughts["state"] == c["_st"])
                    & (clean_county(droughts["county"]) == c["_co"]), "inner"))
    return joined.select(
        F.col("releaseDate").alias("release_date"), F.col("fips_id").cast("long"),
        F.col("state_county").cast("long"), F.col("NONE").alias("none"),
        F.col("D0").alias("d0"), F.col("D1").alias("d1"), F.col("D2").alias("d2"),
        F.col("D3").alias("d3"), F.col("D4").alias("d4"),
        F.col("validStart").alias("valid_start"), F.col("validEnd").alias("valid_end"))


def airquality_table(air: DataFrame, state_codes: DataFrame, counties: DataFrame) -> DataFrame:
    """Air rows with the county id reached through state name -> abbreviation ->
    (abbreviation, county); rows failing either step are dropped, repeats stay."""
    s = _state_names(state_codes)
    c = _lookup(counties.select("index", F.col("state").alias("_st"), F.col("county").alias("_co")),
                ["_st", "_co"], "state_county")
    joined = (air.join(s, air["state_name"] == s["_name"], "inner")
              .join(c, (F.col("_abbr") == c["_st"]) & (air["county_name"] == c["_co"]), "inner"))
    return joined.select(F.col("state_county").cast("long"), "city_name", "aqi", "date_of_last_change")


def temperatures_table(temps: DataFrame, country: str = HOME_COUNTRY, impute: bool = True,
                       gap_fill: bool = False) -> DataFrame:
    """Home-country rows: date, state name and the temperature, imputed by the state's mean
    over the whole table (NULL when the state has no value) and with date gaps filled as
    asked for, as in ``clean_temperatures``."""
    home = temps.where(F.col("Country") == F.lit(country)).drop("Country")
    if gap_fill:
        home = fill_date_gaps(home, "State", "dt", "AverageTemperature", fill=None if impute else 0.0)
    if impute:
        home = impute_group_mean(home, "State", "AverageTemperature", "average_temperature")
    else:
        home = home.withColumn("average_temperature", nan_to_null("AverageTemperature"))
    return home.select("dt", F.col("State").alias("state"), "average_temperature")


# ---------------------------------------------------------------- roll-up

def annual_report(airquality: DataFrame, temperatures: DataFrame, wildfires: DataFrame,
                  droughts: DataFrame, counties: DataFrame, state_codes: DataFrame,
                  categories: list[str] | None = None) -> DataFrame:
    """Per (state, year): integer mean AQI, mean temperature, fire count and drought index.

    Each source is aggregated to (state, year) before the four are joined, which keeps
    the joins small and the counts exact; only pairs present in all four remain.
    The drought index is the mean of each row's largest category share (``NONE``
    included by default).
    """
    return report_from_totals(aqi_totals(airquality, counties),
                              other_measures(temperatures, wildfires, droughts, counties, state_codes, categories))


def _state_of_county(counties: DataFrame) -> DataFrame:
    return bounded_broadcast(counties.select(F.col("index").alias("_id"), "state"), DIMENSION_BROADCAST_ROWS)


def aqi_totals(airquality: DataFrame, counties: DataFrame) -> DataFrame:
    """Sum and number of AQI values per (state, year). Totals of separate air rows add up, so
    new rows can be taken in without the old ones."""
    return (airquality.join(_state_of_county(counties), F.col("state_county") == F.col("_id"))
            .groupBy("state", F.year("date_of_last_change").alias("year"))
            .agg(F.sum("aqi").alias("aqi_sum"), F.count("aqi").alias("aqi_count")))


def report_from_totals(totals: DataFrame, measures: DataFrame) -> DataFrame:
    """The annual report from AQI totals (several rows per state and year add up) and the
    measures of the other sources."""
    mean = F.sum("aqi_sum") / F.nullif(F.sum("aqi_count"), F.lit(0))
    aqi = totals.groupBy("state", "year").agg(truncate_to_int(mean).alias("aqi"))
    return (aqi.join(measures, ["state", "year"])
            .select("state", F.col("year").cast("int"), "aqi", "temperature", F.col("wildfires").cast("long"), "droughts")
            .orderBy("state", "year"))


def other_measures(temperatures: DataFrame, wildfires: DataFrame, droughts: DataFrame, counties: DataFrame,
                   state_codes: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Mean temperature, fire count and drought index of each (state, year) that has all three."""
    cats = [c.lower() for c in (categories or DROUGHT_CATEGORIES)]
    c = _state_of_county(counties)
    s = _state_names(state_codes)
    temp = (temperatures.join(s, temperatures["state"] == s["_name"], "inner")
            .groupBy(F.col("_abbr").alias("state"), F.year("dt").alias("year"))
            .agg(F.avg(nan_to_null("average_temperature")).alias("temperature")))
    fires = (wildfires.join(c, wildfires["state_county"] == c["_id"], "inner")
             .groupBy("state", F.col("fire_year").alias("year"))
             .agg(F.count(F.lit(1)).alias("wildfires")))
    drought = (droughts.join(c, droughts["state_county"] == c["_id"], "inner")
               .groupBy("state", F.year("release_date").alias("year"))
               .agg(F.avg(row_greatest(*cats)).alias("droughts")))
    return temp.join(fires, ["state", "year"]).join(drought, ["state", "year"])
