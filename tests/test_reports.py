"""Reports and namespace jobs on small inputs made up for the tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from rillet.jobs import environment, environment_reports, listening, music, profiles
from rillet.schemas import SOURCE_SCHEMAS
from rillet.session import new_work_folder


def _write(spark, folder: str, table: str, rows: list[dict]) -> None:
    schema = SOURCE_SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema).write.parquet(f"{folder}/{table}.parquet")


def test_fire_days_last_until_containment(spark):
    folder = new_work_folder(spark, "test")
    julian = 2457023.5  # 1 January 2015
    fire = {"STATE": "AA", "COUNTY": "Lake"}
    _write(spark, folder, "fire_records", [
        {**fire, "DISCOVERY_DATE": julian, "CONT_DATE": julian + 9}, {**fire, "DISCOVERY_DATE": julian + 1, "CONT_DATE": julian},
        {**fire, "DISCOVERY_DATE": julian + 20}, {"STATE": "AA", "DISCOVERY_DATE": julian + 14}])
    _write(spark, folder, "state_codes", [{"state": "Alpha", "abbr": "AA"}, {"state": "Beta", "abbr": "BB"}])
    days = [("2015-01-01", 10), ("2015-01-10", 20), ("2015-01-11", 40), ("2015-01-15", 60), ("2015-01-21", 30), ("2015-01-22", 50),
            ("2015-01-05", None), ("2015-02-30", 99), ("5 May", 99)]
    _write(spark, folder, "air_samples", [{"state_name": "Alpha", "county_name": "Lake", "date_local": d, "aqi": a} for d, a in days]
           + [{"state_name": "Alpha", "county_name": "lake", "date_local": "2015-01-05", "aqi": 70},
              {"state_name": "Beta", "date_local": "2015-01-05", "aqi": 7}])
    got = sorted(tuple(r) for r in environment_reports.fire_day_air_quality(spark, folder).collect())
    assert got == [("AA", 3, 20.0, 4, 55.0), ("BB", 0, None, 1, 7.0)]


def test_switches_change_the_temperatures_table(spark, small_dir):
    folder = new_work_folder(spark, "test")
    for table in ("fire_records", "air_samples", "drought_reports", "state_codes"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(60).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    home = [("Alpha", date(2000, 1, 1), 2.0), ("Alpha", date(2000, 1, 3), None), ("Alpha", date(2001, 1, 1), 4.0),
            ("Beta", date(2000, 6, 1), float("nan"))]
    _write(spark, folder, "state_temperatures", [{"State": s, "dt": d, "AverageTemperature": t, "Country": "Arvenland"} for s, d, t in home]
           + [{"State": "Far", "dt": date(1990, 1, 1), "AverageTemperature": 9.0, "Country": "Elsewhere"}])
    filled = profiles.temperature_gap_fill(spark, folder)
    assert filled.count() == 2 * 367 and filled.where("AverageTemperature = 0 and State = 'Alpha'").count() == 364
    got = {tuple(r) for r in environment_reports.warehouse_switch_comparison(spark, folder).collect()}
    assert got == {("plain", "Alpha", 3, 1, 3.0), ("plain", "Beta", 1, 1, None), ("impute", "Alpha", 3, 0, 3.0),
                   ("impute", "Beta", 1, 1, None), ("gap_fill", "Alpha", 367, 1, 6 / 366), ("gap_fill", "Beta", 367, 1, 0.0)}


def test_report_refresh_can_be_repeated(spark, small_dir):
    src = environment.load_sources(spark, small_dir)
    root, day = new_work_folder(spark, "test"), date(2010, 7, 1)
    environment_reports.start_annual_report(src, root, day)
    reports = []
    for _ in range(2):
        environment_reports.refresh_annual_report(src.air, src.states, root, day)
        reports.append(sorted(spark.read.parquet(f"{root}/annual_reports").collect()))
    assert reports[0] == reports[1] == sorted(environment.annual_report(spark, small_dir).collect())


def test_tied_songs_share_a_rank(spark):
    folder = new_work_folder(spark, "test")
    # Song n is played 12 - n times, and the last four once; one play falls into the next month.
    plays = [n for n in range(10) for _ in range(12 - n)] + [10, 11, 12, 13]
    rows = [{"page": "NextSong", "song": f"song {n}", "artist": None, "userId": str(i % 3), "ts": 1_538_352_000_000 + i}
            for i, n in enumerate(plays)]
    rows += [{"page": "Home", "song": "song 1", "ts": 1_538_352_000_000}, {**rows[0], "ts": 1_541_030_400_000}]
    _write(spark, folder, "listen_log", rows)
    got = sorted(tuple(r) for r in listening.monthly_song_chart(spark, folder).collect())
    assert [(r[1], r[2], r[3]) for r in got] == [(10, n + 1, f"song {n}") for n in range(10)] + [(11, 1, "song 0")]
    assert got[0][5:] == (12, 3) and got[-1][5:] == (1, 1)


def test_state_lookup_numbers_every_state_once(spark, small_dir):
    states = environment.state_lookup(spark, small_dir)
    assert sorted(r["index"] for r in states.collect()) == list(range(states.count()))
    codes = environment.load_sources(spark, small_dir).states
    assert states.select("state", "abbr").exceptAll(codes.select("state", "abbr")).count() == 0


def test_unique_row_ids_do_not_repeat(spark, small_dir):
    rows = music.unique_row_id(spark, small_dir)
    plays = spark.read.parquet(f"{small_dir}/listen_log.parquet").where(F.col("page") == "NextSong")
    assert rows.select("id").distinct().count() == rows.count() == plays.count()


def test_namespace_jobs_leave_no_database(spark, small_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    columns = environment.catalog_columns(spark, small_dir).collect()
    assert {r["table"] for r in columns} == set(environment.WAREHOUSE_TABLES)
    report = [(r["column"], r["data_type"]) for r in sorted(columns, key=lambda r: r["position"]) if r["table"] == "annual_reports"]
    assert report == [("state", "string"), ("year", "int"), ("aqi", "int"), ("temperature", "double"), ("wildfires", "bigint"),
                      ("droughts", "double")]
    assert [tuple(r) for r in environment.reset_tables(spark, small_dir).collect()] == [
        ("create", "states_abbrv", 52), ("truncate", "states_abbrv", 0), ("drop", "", 0)]
    assert {d.name for d in spark.catalog.listDatabases()} == before
