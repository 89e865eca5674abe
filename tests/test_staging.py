from rillet.schemas import LOG_EVENT, LOG_EVENT_FIELDS

# Log lines made up for the test: good, lower-case keys, string session id, truncated, empty.
LINES = [
    ("f1", 1, '{"firstName": "Ann", "sessionId": 7, "ts": 1541106106796, "length": 12.5, "page": "NextSong"}'),
    ("f1", 2, '{"firstname": "bo", "sessionId": 8, "ts": 5, "page": "Home"}'),
    ("f1", 3, '{"firstName": "Cy", "sessionId": "9", "ts": 6}'),
    ("f2", 1, '{"firstName": "Di", "sessionId": 10, "ts'),
    ("f2", 2, ""),
    ("f2", 3, '{"a": 1} trailing'),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_path string, line_no int, line string")


def test_stage_files_by_period_template(spark, scratch):
    import datetime as dt
    from rillet.sources.files import stage_files
    rows = spark.createDataFrame([("2018", "11", '{"ts": 1, "sessionId": 3, "page": "Home"}'),
                                  ("2018", "12", '{"ts": 2, "sessionId": 4, "page": "Home"}')],
                                 "y string, m string, line string")
    rows.select("y", "m", "line").write.partitionBy("y", "m").text(f"{scratch}/log")
    paths = [f"$['{f}']" for f in LOG_EVENT_FIELDS]
    staged = stage_files(spark, scratch + "/log/y={year}/m={month:02d}/", dt.date(2018, 11, 15),
                         LOG_EVENT, json_paths=paths)
    assert [r["ts"] for r in staged.collect()] == [1]
    by_key = stage_files(spark, scratch + "/log/y={year}/m={month}/", dt.date(2018, 12, 1), LOG_EVENT)
    assert [r["sessionId"] for r in by_key.collect()] == [4]
