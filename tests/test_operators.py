import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators import cleaning, dedupe, profiling
from rillet.operators.keys import rank_within_groups, sequence_key


def _null_safe(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def test_count_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",), (None,), (None,)], "v string")
    assert profiling.count_duplicates(df).first()["duplicates"] == 7
    distinct = spark.createDataFrame([("a",), ("b",)], "v string")
    assert profiling.count_duplicates(distinct).first()["duplicates"] is None


def test_count_duplicates_shuffles_hashes_only(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (2, 2), (2, 2), (3, 1)], "a int, b int")
    counted = profiling.count_duplicates(df)
    assert counted.first()["duplicates"] == 2
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(hash_1" in plan and "hashpartitioning(a" not in plan


def test_missing_fractions_threshold(spark):
    df = spark.createDataFrame([(1.0, 1), (None, 2), (float("nan"), 3), (4.0, None)], "x double, n int")
    rows = {r["column"]: r for r in profiling.missing_fractions(df, 0.5).collect()}
    assert rows["x"]["fraction"] == 0.5 and rows["x"]["complete"] is True
    assert rows["n"]["fraction"] == 0.25
    rows = {r["column"]: r for r in profiling.missing_fractions(df, 0.25).collect()}
    assert rows["x"]["complete"] is False and rows["n"]["complete"] is True


def test_per_group_sample_sizes_round_half_even(spark):
    rows = [("g10", i) for i in range(10)] + [("g30", i) for i in range(30)] + \
           [("g50", i) for i in range(50)] + [(None, i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v int")
    sizes = {r["g"]: r["sample_rows"] for r in cleaning.per_group_sample_size(df, ["g"], 0.05).collect()}
    assert sizes == {"g10": 0, "g30": 2, "g50": 2}
    sample = cleaning.sample_per_group(df, ["g"], 0.05, seed=7)
    got = {r["g"]: r["n"] for r in sample.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert got == {"g30": 2, "g50": 2}
    assert sample.distinct().count() == sample.count()
    again = cleaning.sample_per_group(df, ["g"], 0.05, seed=7)
    assert sorted(sample.collect()) == sorted(again.collect())


def test_sample_per_group_with_one_hot_group(spark):
    # One group holds most rows; the sample size must still be exact.
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v int")
    sample = cleaning.sample_per_group(df, ["g"], 0.1, seed=1)
    got = {r["g"]: r["n"] for r in sample.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert got["hot"] == 300


def test_sample_per_group_takes_the_lowest_draws(spark):
    df = spark.range(20000).select((F.col("id") % 3 * (F.col("id") % 2)).alias("g"), "id")
    draws = df.withColumn("draw", F.xxhash64(F.lit(5), "g", "id"))
    nth = draws.withColumn("nth", F.row_number().over(Window.partitionBy("g").orderBy("draw")))
    for fraction in (0.0, 0.31, 1.0):
        sizes = cleaning.per_group_sample_size(df, ["g"], fraction)
        expected = nth.join(sizes, "g").where("nth <= sample_rows").select("g", "id")
        assert sorted(cleaning.sample_per_group(df, ["g"], fraction, seed=5).collect()) == sorted(expected.collect())


def test_rank_within_groups_matches_row_number(spark):
    rows = [(i % 5 if i % 11 else None, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    for parts in (1, 3, 8):
        ranked = rank_within_groups(df, ["g"], ["k", "v"], name="r", num_partitions=parts)
        w = Window.partitionBy("g").orderBy("k", "v")
        brute = df.withColumn("r", F.row_number().over(w).cast("long"))
        key = _null_safe
        assert sorted(ranked.collect(), key=key) == sorted(brute.collect(), key=key)


def test_sequence_key_consecutive_from_start(spark):
    df = spark.createDataFrame([(f"id{i:03d}",) for i in range(97)], "k string")
    out = sequence_key(df, ["k"], start=0, name="id").orderBy("k").collect()
    assert [r["id"] for r in out] == list(range(97))


def test_gap_fill_spine(spark):
    df = spark.createDataFrame([(dt.date(2019, 6, 1), 1.5, 0.1, "S"), (dt.date(2020, 3, 1), 2.5, 0.2, "S")],
                               "dt date, t double, u double, s string")
    out = cleaning.fill_date_gaps(df, "s", "dt", "t", fill=0.0)
    assert out.count() == 367
    filled = out.where("dt = DATE'2019-01-01'").first()
    assert filled["t"] == 0.0 and filled["u"] is None


def test_impute_group_mean(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("a", float("nan")), ("b", None), (None, 5.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = cleaning.impute_group_mean(df, "g", "v", "w").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r["w"])
    assert sorted(by_group["a"]) == [1.0, 2.0, 2.0, 3.0]
    assert by_group["b"] == [None]
    assert sorted(by_group[None]) == [5.0, 5.0]


def test_insert_ignore_keeps_stored_row(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    new = spark.createDataFrame([(1, "Anne", "paid", 2), (2, "Bo", "free", 1), (2, "Bob", "paid", 0)],
                                "id int, name string, level string, o int")
    out = sorted(dedupe.insert_ignore(target, new, ["id"], ["o"]).collect())
    assert [tuple(r) for r in out] == [(1, "Ann", "free"), (2, "Bob", "paid")]


def test_upsert_columns_first_names_last_level(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    new = spark.createDataFrame([(1, "Anne", "paid", 5)], "id int, name string, level string, o int")
    out = dedupe.upsert_columns(target, new, ["id"], ["o"], keep=["name"], update=["level"]).collect()
    assert [tuple(r) for r in out] == [(1, "Ann", "paid")]


def test_upsert_rows_last_wins(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    new = spark.createDataFrame([(1, "Anne", "paid", 5)], "id int, name string, level string, o int")
    out = dedupe.upsert_rows(target, new, ["id"], ["o"]).collect()
    assert [tuple(r) for r in out] == [(1, "Anne", "paid")]


def test_distinct_rows_keeps_both_levels(spark):
    df = spark.createDataFrame([(1, "Ann", "free"), (1, "Anne", "paid"), (1, "Ann", "free")],
                               "id int, name string, level string")
    assert dedupe.distinct_rows(df).count() == 2


def test_crosstab_fills_zero(spark):
    df = spark.createDataFrame([(2001, "x"), (2001, "y"), (2002, "x"), (None, "x"), (2003, None)],
                               "y int, c string")
    out = {(r["y"], r["c"]): r["n"] for r in profiling.crosstab_long(df, "y", "c", "n").collect()}
    assert out == {(2001, "x"): 1, (2001, "y"): 1, (2002, "x"): 1, (2002, "y"): 0}


def test_conform_casts_staged_text(spark):
    from rillet.schemas import _schema
    staged = spark.createDataFrame([("9.0", "", "2018-11-01", "x"), ("12", "1.5", "bad", None)],
                                   "a string, b string, d string, s string")
    out = cleaning.conform(staged, _schema("a INT, b DOUBLE, d DATE, s STRING")).collect()
    assert [tuple(r) for r in out] == [(9, None, dt.date(2018, 11, 1), "x"), (12, 1.5, None, None)]
    with pytest.raises(Exception):
        cleaning.conform(staged, _schema("a INT, b DOUBLE, d DATE, s STRING"), strict=True).collect()


def test_set_difference_and_union(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    b = spark.createDataFrame([(2,)], "k int")
    assert [r["k"] for r in cleaning.set_difference(a, b).collect()] == [1]
    assert cleaning.union_all(a, b).count() == 4
