import datetime as dt

from pyspark.sql import functions as F

from rillet.plans import environment as E
from rillet.schemas import DROUGHT_REPORTS, FIRE_RECORDS

FIRE_COLS = [f.name for f in FIRE_RECORDS.fields]


def fire(objectid, state, county, code, name, year=2005, day=2453403.5):
    row = dict.fromkeys(FIRE_COLS)
    row.update(OBJECTID=objectid, FOD_ID=objectid, FPA_ID=objectid, FIRE_YEAR=year, DISCOVERY_DATE=day,
               DISCOVERY_DOY="33", DISCOVERY_TIME="", STAT_CAUSE_CODE=9.0, STAT_CAUSE_DESCR="Misc",
               FIRE_SIZE=1.0, FIRE_SIZE_CLASS="A", STATE=state, COUNTY=county, FIPS_CODE=code,
               FIPS_NAME=name)
    return tuple(row[c] for c in FIRE_COLS)


def test_fire_ids_each_in_own_column(spark):
    fires = spark.createDataFrame([fire("1", "AA", "Lake", "001", "Lake County"),
                                   fire("2", "AA", "Hill", "002", "Hill County"),
                                   fire("3", "AA", None, "003", "X County"),
                                   fire("4", "BB", "Dale", None, None)], FIRE_RECORDS)
    droughts = spark.createDataFrame([], DROUGHT_REPORTS)
    counties = E.states_counties_dim(fires)
    fips = E.fips_dim(fires, droughts)
    table = E.wildfires_table(fires, fips, counties)
    got = {r["objectid"]: r for r in table.collect()}
    assert set(got) == {"1", "2"}
    for oid, county, code in (("1", "Lake", 1), ("2", "Hill", 2)):
        c = counties.where(F.col("county") == county).first()["index"]
        f = fips.where(F.col("fips_code") == code).first()["index"]
        assert got[oid]["state_county"] == c and got[oid]["fips_id"] == f
    assert got["1"]["discovery_time"] == -1 and got["1"]["discovery_date"] == dt.date(2005, 2, 2)
    assert sorted(r["index"] for r in counties.collect()) == list(range(4))


def test_report_needs_all_four_sources(spark):
    counties = spark.createDataFrame([(0, "AA", "Lake"), (1, "BB", "Hill")], "index bigint, state string, county string")
    states = spark.createDataFrame([("Alpha", "AA"), ("Beta", "BB")], "state string, abbr string")
    air = spark.createDataFrame([(0, "c", 10, dt.date(2005, 5, 1)), (0, "c", 11, dt.date(2005, 6, 1)),
                                 (1, "c", 5, dt.date(2005, 1, 1))],
                                "state_county bigint, city_name string, aqi int, date_of_last_change date")
    temps = spark.createDataFrame([(dt.date(2005, 1, 1), "Alpha", 3.0), (dt.date(2005, 1, 1), "Beta", 4.0)],
                                  "dt date, state string, average_temperature double")
    fires = spark.createDataFrame([(0, 2005), (0, 2005)], "state_county bigint, fire_year int")
    droughts = spark.createDataFrame([(0, dt.date(2005, 3, 1), 100.0, 0.0, 0.0, 0.0, 0.0, 0.0),
                                      (0, dt.date(2005, 3, 8), 40.0, 60.0, 10.0, 0.0, 0.0, 0.0)],
                                     "state_county bigint, release_date date, none double, d0 double, "
                                     "d1 double, d2 double, d3 double, d4 double")
    report = E.annual_report(air, temps, fires, droughts, counties, states).collect()
    assert [tuple(r) for r in report] == [("AA", 2005, 10, 3.0, 2, 80.0)]
