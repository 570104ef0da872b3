"""Typed scans from several formats and schema conformance of older extracts."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.sources.tables import SCHEMAS, Tables, conform_schema, scan_table, stage_tables


def _artists(spark):
    # A made-up artist row in the base-table schema.
    return spark.createDataFrame([(1, "Name One", None, dt.datetime(2026, 1, 1), 6, dt.datetime(2026, 2, 1))],
                                 SCHEMAS["artists"])


def test_scan_csv_and_json(spark, tmp_path):
    df = _artists(spark)
    df.write.option("header", True).csv(str(tmp_path / "artists"))
    csv = scan_table(spark, str(tmp_path), "artists", "csv")
    assert csv.schema == SCHEMAS["artists"] and csv.first().last_error_code == 6
    jdir = tmp_path / "j"
    df.write.json(str(jdir / "artists"))
    js = Tables(spark, str(jdir), "json").artists
    assert js.schema == SCHEMAS["artists"] and js.first().name == "Name One"


def test_conform_schema_adds_missing_columns(spark):
    old = spark.createDataFrame([(1, "Old", "m1", dt.datetime(2025, 1, 1))],
                                "id long, name string, mbid string, created_at timestamp")
    once = conform_schema(old, "artists")
    assert once.schema == SCHEMAS["artists"]
    assert once.first().last_error_code is None
    assert conform_schema(once, "artists").collect() == once.collect()


def test_stage_tables_renames(spark):
    staged = stage_tables({"artists": _artists(spark)})
    assert staged["artists"].columns == ["artist_id", "artist_name", "mbid", "created_at"]


def test_compressed_tables_are_not_taken_for_small_ones(spark, tmp_path):
    rows = spark.range(100_000).select("id", F.col("id").alias("genre_id"), F.col("id").alias("artist_id"), F.lit(1).alias("rank_in_genre"),
                                       F.current_date().alias("fetched_at"))
    rows.coalesce(1).write.parquet(str(tmp_path / "genre_artists"))
    size = sum(f.stat().st_size for f in (tmp_path / "genre_artists").glob("*.parquet"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(2 * size))
    try:
        members = Tables(spark, str(tmp_path)).genre_artists
        plan = members.join(members.withColumnRenamed("artist_id", "other"), "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
