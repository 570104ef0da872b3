"""Exact rounding, name folding, slugs, denylist and trigram similarity."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions.numeric import pct_change, round_ratio
from panelcast.functions.text import matches_denylist, normalize_name, slug, trigrams


def test_pct_change_rounds_half_away_from_zero(spark):
    rows = [(20201, 20000, 1.01), (19799, 20000, -1.01), (5, 0, None), (121103, 14848, 715.62),
            (79938, 17194, 364.92), (42492, 17624, 141.10), (1005, 1000, 0.5), (995, 1000, -0.5),
            (100005, 100000, 0.01), (99995, 100000, -0.01)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a long, b long")
    got = [r[0] for r in df.select(pct_change("a", "b").cast("double")).collect()]
    assert got == [e for _, _, e in rows]


def test_round_ratio_four_places(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "n long, d long")
    got = [float(r[0]) for r in df.select(round_ratio("n", "d", 4, scale=1)).collect()]
    assert got == [0.3333, 0.6667, 0.125]


def test_normalize_and_slug(spark):
    # Names are made up for the test.
    df = spark.createDataFrame([(7, "Sigur Rós", False), (7, "!!!", False), (7, "Darn Band", True),
                                (8, "  ØYSTEIN Łódź straße ", False), (9, "Йога", False)],
                               "id long, name string, unsafe boolean")
    out = df.select(normalize_name("name").alias("n"), slug("id", normalize_name("name"), ~F.col("unsafe")).alias("s"))
    got = [(r.n, r.s) for r in out.collect()]
    assert got[0] == ("sigur ros", "7-sigur-ros")
    assert got[1] == ("!!!", "7-artist")
    assert got[2][1] == "7-redacted"
    assert got[3] == ("oystein lodz strasse", "8-oystein-lodz-strasse")
    assert got[4][0] == "иога"


def test_normalize_is_idempotent_and_ignores_case(spark):
    df = spark.createDataFrame([("Émile ÇA",), ("émile ça",), ("EMILE CA",)], "name string")
    once = df.select(normalize_name("name").alias("n"))
    twice = once.select(normalize_name("n").alias("n2"), "n")
    rows = twice.collect()
    assert {r.n for r in rows} == {"emile ca"}
    assert all(r.n == r.n2 for r in rows)


def test_denylist_is_case_insensitive_for_all_letters(spark):
    df = spark.createDataFrame([("DARN it",), ("Crudité",), ("fine",), ("ДАРН",)], "name string")
    got = [r[0] for r in df.select(matches_denylist("name", "darn|crud|дарн")).collect()]
    assert got == [True, True, False, True]


def _score(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(trigrams("a").alias("x"), trigrams("b").alias("y"))
    r = df.select(F.size(F.array_intersect("x", "y")).alias("s"), F.size(F.array_union("x", "y")).alias("u")).first()
    return r.s, r.u


def test_trigram_similarity_matches_worked_examples(spark):
    assert _score(spark, "word", "two words") == (4, 11)
    assert _score(spark, "radiohed", "radiohead") == (7, 12)
    assert _score(spark, "ra", "radiohead") == (2, 11)
    assert _score(spark, "!!!", "!!!") == (0, 0)
