import datetime as dt

from pyspark.sql import functions as F

from rillet.jobs import environment, music
from rillet.operators import cleaning
from rillet.plans import music as M
from rillet.sources.files import read_source_table


def test_exact_match_keeps_one_row_per_play(spark, small_dir):
    log = read_source_table(spark, small_dir, "listen_log")
    fact = music.songplays_exact_match(spark, small_dir)
    assert fact.count() == M.plays(log).count()
    assert fact.select("songplay_id").distinct().count() == fact.count()
    ids = [r["songplay_id"] for r in fact.select("songplay_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    def run():
        return sorted(map(tuple, music.songplays_exact_match(spark, small_dir).collect()), key=str), \
               sorted(map(tuple, environment.annual_report(spark, small_dir).collect()), key=str)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_imputation_preserves_group_means(spark, small_dir):
    temps = read_source_table(spark, small_dir, "state_temperatures")
    home = temps.where(F.col("Country") == "Arvenland")
    imputed = cleaning.impute_group_mean(home, "State", "AverageTemperature", "t")
    means = imputed.groupBy("State").agg(F.avg("AverageTemperature").alias("raw"), F.avg("t").alias("imp"))
    bad = means.where(F.abs(F.col("raw") - F.col("imp")) > 1e-9)
    assert bad.count() == 0


def test_gap_fill_is_idempotent(spark):
    df = spark.createDataFrame([(dt.date(2001, 3, 1), 1.0, "S"), (dt.date(2002, 5, 1), 2.0, "S"),
                                (dt.date(2001, 7, 1), 3.0, "T")], "dt date, t double, s string")
    once = cleaning.fill_date_gaps(df, "s", "dt", "t")
    twice = cleaning.fill_date_gaps(once, "s", "dt", "t")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_hot_user_keeps_first_name_and_latest_level(spark):
    # Rows made up for the test: one user with most of the plays, switching level once.
    rows = [(f"log_data/2018/11/2018-11-{1 + i // 500:02d}-events.json", "A", "Logged In",
             "Hot" if i else "First", "F", i, "User", 1.0, "free" if i < 1500 else "paid", "X, AA", "PUT",
             "NextSong", 1.0, 5, "S", 200, 1541000000000 + i, "agent", "73") for i in range(2000)]
    rows += [("log_data/2018/11/2018-11-01-events.json", "A", "Logged In", "Cold", "M", 0, "User", 1.0,
              "paid", "X, AA", "PUT", "NextSong", 1.0, 6, "S", 200, 1541000000000, "agent", "8")]
    from rillet.schemas import LISTEN_LOG
    users = {r["user_id"]: r for r in M.users_latest_level(spark.createDataFrame(rows, LISTEN_LOG)).collect()}
    assert users[73]["first_name"] == "First" and users[73]["level"] == "paid"
    assert users[8]["first_name"] == "Cold"


def test_warehouse_build_rerun_replaces_tables(spark, small_dir, scratch):
    first = environment.build_environment(spark, small_dir, scratch)
    report = sorted(map(tuple, first.report.collect()))
    counts = {name: spark.read.parquet(path).count() for name, path in first.tables.items()}
    second = environment.build_environment(spark, small_dir, scratch)
    assert sorted(map(tuple, second.report.collect())) == report
    assert {name: spark.read.parquet(path).count() for name, path in second.tables.items()} == counts
    checks = {(r["table"], r["check"]): r for r in second.checks.collect()}
    assert len(checks) == 12
    # Each check counts its own table.
    for name in first.tables:
        if name != "states_abbrv" and (name, "not_empty") in checks:
            assert checks[(name, "not_empty")]["observed"] == counts[name]
    assert checks[("states_abbrv", "row_count")]["passed"] is True
