"""Each query with a reference SQL statement beside it, compared with DuckDB over the
same source tables (order-insensitive, doubles to 6 decimals)."""

from __future__ import annotations

import math

import duckdb
import pytest

from rillet.jobs import environment, environment_reports, erasure, listening, music, music_loads, plays, profiles
from rillet.schemas import SOURCE_SCHEMAS

CASES = [
    (music.songs_dim, music.SONGS_DIM_SQL),
    (music.artists_dim, music.ARTISTS_DIM_SQL),
    (music.catalog_with_artists, music.CATALOG_WITH_ARTISTS_SQL),
    (music.users_latest_level, music.USERS_LATEST_LEVEL_SQL),
    (music.users_per_level, music.USERS_PER_LEVEL_SQL),
    (music.time_dim, music.TIME_DIM_SQL),
    (music.time_dim_seconds, music.TIME_DIM_SECONDS_SQL),
    (music.songplays_exact_match, music.SONGPLAYS_EXACT_MATCH_SQL),
    (music.songplays_whole_seconds_match, music.SONGPLAYS_WHOLE_SECONDS_MATCH_SQL),
    (music.gender_share, music.GENDER_SHARE_SQL),
    (music.epoch_time_parts, music.EPOCH_TIME_PARTS_SQL),
    (music.upsert_user_levels, music.UPSERT_USER_LEVELS_SQL),
    (music.insert_ignore_songs, music.INSERT_IGNORE_SONGS_SQL),
    (music.check_no_null_keys, music.CHECK_NO_NULL_KEYS_SQL),
    (erasure.inactive_user_erasure, erasure.INACTIVE_USER_ERASURE_SQL),
    (listening.songs_heard_together, listening.SONGS_HEARD_TOGETHER_SQL),
    (listening.listener_retention, listening.LISTENER_RETENTION_SQL),
    (environment_reports.fires_by_drought, environment_reports.FIRES_BY_DROUGHT_SQL),
    (music.late_plays_by_month, music.LATE_PLAYS_BY_MONTH_SQL),
    (music.user_level_changes, music.USER_LEVEL_CHANGES_SQL),
    (environment.clean_droughts, environment.CLEAN_DROUGHTS_SQL),
    (environment.clean_temperatures, environment.CLEAN_TEMPERATURES_SQL),
    (environment.temperatures_table, environment.TEMPERATURES_TABLE_SQL),
    (environment.annual_report, environment.ANNUAL_REPORT_SQL),
    (environment.lost_rows_by_source, environment.LOST_ROWS_BY_SOURCE_SQL),
    (profiles.check_not_empty, profiles.CHECK_NOT_EMPTY_SQL),
    (profiles.check_state_count, profiles.CHECK_STATE_COUNT_SQL),
    (profiles.duplicate_row_count, profiles.DUPLICATE_ROW_COUNT_SQL),
    (profiles.missing_fractions, profiles.MISSING_FRACTIONS_SQL),
    (profiles.drop_all_missing_rows, profiles.DROP_ALL_MISSING_ROWS_SQL),
    (profiles.numeric_summary, profiles.NUMERIC_SUMMARY_SQL),
    (profiles.missing_aqi_top_states, profiles.MISSING_AQI_TOP_STATES_SQL),
    (profiles.mean_aqi_top_states, profiles.MEAN_AQI_TOP_STATES_SQL),
    (profiles.aqi_int_mean_by_state_year, profiles.AQI_INT_MEAN_BY_STATE_YEAR_SQL),
    (profiles.sql_over_views, profiles.SQL_OVER_VIEWS_SQL),
    (profiles.fires_per_year, profiles.FIRES_PER_YEAR_SQL),
    (profiles.fire_cause_by_year, profiles.FIRE_CAUSE_BY_YEAR_SQL),
    (profiles.fire_sample_sizes_per_county, profiles.FIRE_SAMPLE_SIZES_PER_COUNTY_SQL),
    (profiles.staged_int_cast, profiles.STAGED_INT_CAST_SQL),
    (profiles.sequence_key_query, profiles.SEQUENCE_KEY_SQL),
    (profiles.county_labels, profiles.COUNTY_LABELS_SQL),
    (profiles.drought_index_by_state_year, profiles.DROUGHT_INDEX_BY_STATE_YEAR_SQL),
    (profiles.drought_peak_by_county_year, profiles.DROUGHT_PEAK_BY_COUNTY_YEAR_SQL),
    (profiles.drought_rows_by_state_year, profiles.DROUGHT_ROWS_BY_STATE_YEAR_SQL),
    (profiles.temperature_range_by_state, profiles.TEMPERATURE_RANGE_BY_STATE_SQL),
    (profiles.temperature_by_state_year, profiles.TEMPERATURE_BY_STATE_YEAR_SQL),
    (profiles.missing_temperature_dates, profiles.MISSING_TEMPERATURE_DATES_SQL),
    (profiles.json_export_roundtrip, profiles.JSON_EXPORT_ROUNDTRIP_SQL),
    (plays.play_extract, plays.PLAY_EXTRACT_SQL),
    (plays.session_item_lookup, plays.SESSION_ITEM_LOOKUP_SQL),
    (plays.session_playlist, plays.SESSION_PLAYLIST_SQL),
    (plays.song_listeners, plays.SONG_LISTENERS_SQL),
    (plays.keyed_session_table, plays.SESSION_ITEM_LOOKUP_SQL),
    (plays.stage_log_json_paths, plays.STAGE_LOG_JSON_PATHS_SQL),
    (plays.stage_json_auto_query, plays.STAGE_JSON_AUTO_SQL),
    (plays.log_stage_with_quarantine, plays.LOG_STAGE_WITH_QUARANTINE_SQL),
    (plays.log_period_stage, plays.LOG_PERIOD_STAGE_SQL),
    (music_loads.music_month_load, music_loads.MUSIC_MONTH_LOAD_SQL),
    (music_loads.music_hourly_load, music_loads.MUSIC_HOURLY_LOAD_SQL),
    (music_loads.fact_append_load, music_loads.FACT_APPEND_LOAD_SQL),
    (music_loads.dimension_truncate_load, music_loads.DIMENSION_TRUNCATE_LOAD_SQL),
    (music_loads.songplays_partitioned_write, music_loads.SONGPLAYS_PARTITIONED_WRITE_SQL),
    (music_loads.music_star_build, music_loads.MUSIC_STAR_BUILD_SQL),
    (music_loads.music_quality_report, music_loads.MUSIC_QUALITY_REPORT_SQL),
    (music.play_counts_by_artist_match, music.PLAY_COUNTS_BY_ARTIST_MATCH_SQL),
    (music.constraint_violations, music.CONSTRAINT_VIOLATIONS_SQL),
    (plays.play_lookup_tables_build, plays.PLAY_LOOKUP_TABLES_BUILD_SQL),
    (environment.clean_wildfires, environment.CLEAN_WILDFIRES_SQL),
    (environment.clean_air_quality, environment.CLEAN_AIR_QUALITY_SQL),
    (environment.environment_quality_report, environment.ENVIRONMENT_QUALITY_REPORT_SQL),
    (environment_reports.fire_day_air_quality, environment_reports.FIRE_DAY_AIR_QUALITY_SQL),
    (environment_reports.annual_report_refresh, environment_reports.ANNUAL_REPORT_REFRESH_SQL),
    (profiles.drought_state_year_matrix, profiles.DROUGHT_STATE_YEAR_MATRIX_SQL),
    (profiles.environment_sample_extract, profiles.ENVIRONMENT_SAMPLE_EXTRACT_SQL),
    (profiles.environment_clean_export, profiles.ENVIRONMENT_CLEAN_EXPORT_SQL),
    (listening.monthly_song_chart, listening.MONTHLY_SONG_CHART_SQL),
    (listening.plays_by_weekday_hour, listening.PLAYS_BY_WEEKDAY_HOUR_SQL),
    (listening.unmatched_song_report, listening.UNMATCHED_SONG_REPORT_SQL),
    (listening.text_length_violations, listening.TEXT_LENGTH_VIOLATIONS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(r):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in r)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def _duck(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    got = query(spark, small_dir)
    want = _duck(small_dir, sql)
    assert _same(_rows(got.collect()), _rows(want))


WITHOUT_IDS = [
    (music.songplays_title_artist_match, music.SONGPLAYS_TITLE_ARTIST_WITHOUT_IDS_SQL, ["songplay_id"]),
    (music_loads.music_star_staged_build, music_loads.STAGED_SONGPLAYS_WITHOUT_IDS_SQL, ["songplay_id"]),
    (environment.wildfires_table, environment.WILDFIRES_WITHOUT_IDS_SQL, ["state_county", "fips_id"]),
    (environment.droughts_table, environment.DROUGHTS_WITHOUT_IDS_SQL, ["fips_id", "state_county"]),
    (environment.airquality_table, environment.AIRQUALITY_WITHOUT_IDS_SQL, ["state_county"]),
]


@pytest.mark.parametrize("query,sql,ids", WITHOUT_IDS, ids=[q.__name__ for q, _, _ in WITHOUT_IDS])
def test_query_matches_reference_sql_apart_from_ids(spark, small_dir, query, sql, ids):
    got = query(spark, small_dir)
    assert got.where(" OR ".join(f"{c} IS NULL" for c in ids)).count() == 0
    if ids == ["songplay_id"]:
        assert got.select("songplay_id").distinct().count() == got.count()
    assert _same(_rows(got.drop(*ids).collect()), _rows(_duck(small_dir, sql)))


def test_fact_ids_point_at_their_dimension_rows(spark, small_dir):
    from pyspark.sql import functions as F
    from rillet.plans import environment as E
    src = environment.load_sources(spark, small_dir)
    counties, fips = E.states_counties_dim(src.fires), E.fips_dim(src.fires, src.droughts)
    fires = E.wildfires_table(src.fires, fips, counties)
    c = counties.select(F.col("index").alias("ci"), F.col("state").alias("dim_state"),
                        F.col("county").alias("dim_county"))
    f = fips.select(F.col("index").alias("fi"), F.col("fips_name").alias("dim_fips_name"))
    raw = src.fires.select(F.col("OBJECTID").alias("oid"), F.col("STATE").alias("raw_state"),
                           F.col("COUNTY").alias("raw_county"), F.col("FIPS_NAME").alias("raw_fips_name"))
    back = (fires.join(c, F.col("state_county") == F.col("ci"))
            .join(f, F.col("fips_id") == F.col("fi"))
            .join(raw, F.col("objectid") == F.col("oid")))
    assert back.count() == fires.count()
    wrong = back.where((F.col("dim_state") != F.col("raw_state"))
                       | (F.col("dim_county") != F.col("raw_county"))
                       | (F.col("dim_fips_name") != F.col("raw_fips_name")))
    assert wrong.count() == 0
