"""Response classification, fetch outcomes, artist upserts and the idempotent weekly load."""

import contextlib
import datetime as dt
import json
import random

import pytest

from pyspark.sql import functions as F

from panelcast.operators import loads
from panelcast.sources import responses as R
from panelcast.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 8, 23, 12, 0)


def _responses(spark, rows):
    # Bodies are made up for the test in the shape the music API returns.
    full = [(seq, m, aid, lk, None, None, att, st, body, T0) for seq, m, aid, lk, att, st, body in rows]
    return spark.createDataFrame(full, SCHEMAS["api_responses"])


def _info(listeners, playcount):
    return json.dumps({"artist": {"name": "x", "stats": {"listeners": listeners, "playcount": playcount}}})


def test_classify(spark):
    rows = [(1, "artist.getInfo", 1, "mbid", 1, 429, None),
            (2, "artist.getInfo", 1, "mbid", 1, 200, json.dumps({"error": 16, "message": "busy"})),
            (3, "artist.getInfo", 1, "mbid", 1, 200, json.dumps({"error": 6, "message": "gone"})),
            (4, "artist.getInfo", 1, "mbid", 1, 200, json.dumps({"error": 10, "message": "key"})),
            (5, "artist.getInfo", 1, "mbid", 1, 500, "<html>"),
            (6, "artist.getInfo", 1, "mbid", 1, None, None),
            (7, "artist.getInfo", 1, "mbid", 1, 200, "{truncated"),
            (7, "artist.getInfo", 1, "mbid", 1, 200, "{truncated")]
    got = [r.outcome for r in R.classify_responses(_responses(spark, rows)).orderBy("seq").collect()]
    assert got == ["retryable", "retryable", "not_found", "fatal", "retryable", "retryable", "ok"]


def test_resolve_fetch_outcomes(spark):
    rows = [(1, "artist.getInfo", 1, "mbid", 1, 200, _info("42", "100")),
            (2, "artist.getInfo", 62, "mbid", 1, 200, json.dumps({"error": 6})),
            (3, "artist.getInfo", 62, "name", 1, 200, _info("5150", "1")),
            (4, "artist.getInfo", 63, "mbid", 1, 200, json.dumps({"error": 6})),
            (5, "artist.getInfo", 63, "name", 1, 200, json.dumps({"error": 6})),
            (6, "artist.getInfo", 7, "mbid", 1, None, None),
            (7, "artist.getInfo", 8, "mbid", 1, 200, json.dumps({"artist": {"name": "no stats"}})),
            (8, "artist.getInfo", 9, "mbid", 1, 503, None),
            (9, "artist.getInfo", 9, "mbid", 2, 200, _info("5", "6")),
            (10, "artist.getInfo", 10, "name", 1, 200, json.dumps({"error": 6})),
            (11, "artist.getInfo", 11, None, 1, 200, _info("5", "6"))]
    got = {r.artist_id: (r.listeners, r.playcount, r.error_code)
           for r in R.resolve_fetch_outcomes(_responses(spark, rows)).collect()}
    assert got == {1: (42, 100, None), 62: (5150, 1, None), 63: (None, None, 6), 7: (None, None, -1),
                   8: (None, None, -1), 9: (5, 6, None), 10: (None, None, 6), 11: (None, None, -1)}


def test_tag_vocabulary(spark):
    tags = {"tags": {"tag": [{"name": " Rock"}, {"name": "seen live"}, {"name": "80s"}, {"name": "Jazz"},
                             {"name": "rock "}, {"name": "Hip-Hop"}]}}
    rows = [(1, "chart.getTopTags", None, None, 1, 200, json.dumps(tags))]
    got = [(r.genre, r.position) for r in R.decode_tag_vocabulary(_responses(spark, rows)).orderBy("position").collect()]
    assert got == [("rock", 1), ("jazz", 2), ("hip-hop", 3)]
    limited = R.decode_tag_vocabulary(_responses(spark, rows), limit=2).count()
    assert limited == 2


def _artists(spark, rows):
    return spark.createDataFrame([(i, n, m, dt.datetime(2026, 1, 1), None, None) for i, n, m in rows],
                                 SCHEMAS["artists"])


def fixed_tables(spark, **frames):
    """Tables of the given rows; all others are empty."""
    from panelcast.sources.tables import Tables
    t = Tables(spark, "none")
    t._cache.update({name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()} | frames)
    return t


def replayed_upsert(artists, mentions):
    """The mentions taken one by one: name_key -> (id, is_new, mbid), and the conflicting mentions."""
    stored, made, rejects = {i: [n, m] for i, n, m in artists}, set(), set()
    used, seen = max(stored, default=0), {}
    for seq, position, name, mbid in sorted(mentions, key=lambda x: x[:2]):
        key = (name or "").strip(" ").lower()
        if not key:
            continue
        mine = min((i for i, (n, _) in stored.items() if n.strip(" ").lower() == key), default=None)
        if mine is None:
            used += 1
            mine, stored[used] = used, [name, None]
            made.add(used)
        seen[key] = mine
        if mbid:
            if any(m == mbid and i != mine for i, (_, m) in stored.items()):
                rejects.add((seq, position))
            elif stored[mine][1] is None:
                stored[mine][1] = mbid
    return {k: (i, i in made, stored[i][1]) for k, i in seen.items()}, rejects, {i: tuple(v) for i, v in stored.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upsert_equals_taking_mentions_one_by_one(spark, seed):
    r = random.Random(seed)
    names = ["Ab", "ab ", "Cd", "cd", "É", "e", "F", "G", "H", "I", "J", " "]
    held = r.sample(range(8), 4)
    rows = [(i + 1, n, f"m{held[i]}" if i < 4 else None) for i, n in enumerate(r.sample(names[:-1], 7))]
    mentions = [(r.randrange(30), p, r.choice(names), r.choice([None, "", *[f"m{i}" for i in range(12)]])) for p in range(60)]
    after, id_map, rejects = loads.upsert_artists(
        _artists(spark, rows), spark.createDataFrame(mentions, "seq long, position long, name string, mbid string"))
    keys, conflicts, stored = replayed_upsert(rows, mentions)
    assert {x.name_key: (x.artist_id, x.is_new, x.mbid) for x in id_map.collect()} == keys
    assert {(x.seq, x.position) for x in rejects.collect()} == conflicts
    assert {x.id: (x.name, x.mbid) for x in after.collect()} == stored


def test_upsert_keeps_first_spelling_and_fills_mbid(spark):
    a = _artists(spark, [(1, "Abc", None), (2, "Other", "m2")])
    mentions = spark.createDataFrame([(1, 1, " abc ", "m1"), (1, 2, "New One", "m2"), (2, 1, "new one", "m3"),
                                      (3, 1, "Third", None)], "seq long, position long, name string, mbid string")
    new_artists, id_map, rejects = loads.upsert_artists(a, mentions)
    m = {r.name_key: (r.artist_id, r.is_new, r.mbid) for r in id_map.collect()}
    assert m["abc"] == (1, False, "m1")
    assert m["new one"] == (3, True, "m3")
    assert m["third"] == (4, True, None)
    names = {r.id: (r.name, r.mbid) for r in new_artists.collect()}
    assert names[1] == ("Abc", "m1") and names[3] == ("New One", "m3")
    assert [r.mbid for r in rejects.collect()] == ["m2"]


def test_seeds_rerun_add_nothing(spark, sf001):
    from panelcast.sources.tables import Tables
    t = Tables(spark, sf001)
    run = dt.date(2026, 8, 23)
    rows, artists2 = loads.seed_chart_artists(t.api_responses, t.artists, t.weekly_charts, run)
    rows = rows.collect()
    assert rows
    charts2 = t.weekly_charts.unionByName(spark.createDataFrame(
        [(10_000_000 + i, r.artist_id, r.rank, r.page, r.snapshot_date) for i, r in enumerate(rows)],
        SCHEMAS["weekly_charts"]))
    again, _ = loads.seed_chart_artists(t.api_responses, artists2, charts2, run)
    assert again.count() == 0

    edges, artists3 = loads.seed_similar_artists(t.api_responses, t.artists, t.artist_similarities, run)
    edges = edges.withColumn("id", F.monotonically_increasing_id() + 10_000_000)
    edges2 = t.artist_similarities.unionByName(edges.select(*t.artist_similarities.columns))
    again, _ = loads.seed_similar_artists(t.api_responses, artists3, edges2, run)
    assert again.count() == 0
    # Every new edge target resolves to an artist of the updated table.
    ids = artists3.select(F.col("id").alias("similar_artist_id"))
    assert edges.join(ids, "similar_artist_id", "left_anti").count() == 0


def test_prune_finds_orphans_once_and_counts_their_edges(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    artists = table([(i,) for i in range(1, 7)], "id long")
    used = [table([(i,)], "artist_id long") for i in (1, 2, 3)]
    none = table([], "artist_id long")
    # 4, 5 and 6 are orphans.  One edge joins two of them, one is a loop, one has no known target.
    edges = table([(1, 1, 2), (2, 1, 4), (3, 4, 5), (4, 5, 5), (5, 3, None), (6, 4, None)], "id long, artist_id long, similar_artist_id long")
    new = loads.prune_orphan_artists(artists, used[0], used[1], used[2], none, edges)
    assert {r.id: r.edges_removed for r in new["orphans"].collect()} == {4: 3, 5: 2, 6: 0}
    assert sorted(r.id for r in new["artist_similarities"].collect()) == [1, 5]
    assert sorted(r.id for r in new["artists"].collect()) == [1, 2, 3]
    # One join from the orphans to their edges; the used artists aren't looked for again.
    assert new["orphans"]._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
