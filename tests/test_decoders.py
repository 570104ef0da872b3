"""Landed charts, memberships and similar artists as rows.  All bodies are made up in the shape the music API returns."""

import datetime as dt
import json

from panelcast.operators import loads
from panelcast.sources import responses as R
from panelcast.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 8, 23, 12, 0)


def _landed(spark, rows):
    """Rows of (seq, method, artist_id, subject, page, attempt, status, body)."""
    return spark.createDataFrame(
        [(seq, method, artist, None, subject, page, attempt, status, body if isinstance(body, str) else json.dumps(body), T0)
         for seq, method, artist, subject, page, attempt, status, body in rows], SCHEMAS["api_responses"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_chart_pages_come_from_the_last_good_attempt(spark):
    chart = lambda *names: {"artists": {"artist": [{"name": n, "mbid": m} for n, m in names]}}
    method = "chart.getTopArtists"
    landed = _landed(spark, [
        (1, method, None, None, 1, 1, 200, chart(("Old", "m0"))),
        (2, method, None, None, 1, 2, 200, chart((" Ana ", "m1"), ("Bo", ""))),
        (2, method, None, None, 1, 2, 200, chart((" Ana ", "m1"), ("Bo", ""))),
        (3, method, None, None, 1, 3, 503, chart(("Never", None))),
        (4, method, None, None, 1, 3, 200, {"error": 16}),
        (5, method, None, None, 2, 1, 200, {"artists": {}}),
        (6, method, None, None, 3, 1, 200, {"artists": {"artist": [{"name": "Cy"}]}}),
        (7, method, None, None, 4, 1, 200, '{"artists": {"art'),
        (8, "tag.getTopArtists", None, "rock", 5, 1, 200, chart(("Other", None)))])
    assert _rows(R.decode_chart_pages(landed)) == [(1, 1, " Ana ", "m1"), (1, 2, "Bo", None), (3, 1, "Cy", None)]


def test_members_of_genres_and_countries_skip_malformed_entries(spark):
    entry = lambda name, rank, mbid="": {"name": name, "mbid": mbid, "@attr": {"rank": rank}}
    landed = _landed(spark, [
        (1, "tag.getTopArtists", None, "rock", 1, 1, 200, {"topartists": {"artist": [
            entry("Ana", "1", "m1"), entry("", "2"), entry("Bo", "third"), entry("Cy", "4"), {"name": "Di"}, entry("Ed", "5.5")]}}),
        (1, "tag.getTopArtists", None, "rock", 1, 1, 200, {"topartists": {"artist": [entry("Replayed", "1")]}}),
        (2, "geo.getTopArtists", None, "Norland", 1, 1, 200, {"topartists": {"artist": [entry("Ana", "7")]}}),
        (3, "geo.getTopArtists", None, "Sudland", 1, 1, 200, {"topartists": {}}),
        (4, "geo.getTopArtists", None, "Ostland", 1, 1, 200, {"error": 6, "topartists": {"artist": [entry("Ana", "1")]}}),
        (5, "geo.getTopArtists", None, "Ostland", 1, 1, 500, {"topartists": {"artist": [entry("Ana", "1")]}})])
    got = _rows(R.decode_genre_members(landed))
    # Either row of a replayed seq may be the one that counts.
    first = [r for r in got if r[0] == 1]
    assert first in ([(1, "genre", "rock", "Ana", "m1", 1), (1, "genre", "rock", "Cy", None, 4)],
                     [(1, "genre", "rock", "Replayed", None, 1)])
    assert [r for r in got if r[0] != 1] == [(2, "country", "Norland", "Ana", None, 7)]


def test_similar_artists_keep_their_place_in_the_list(spark):
    landed = _landed(spark, [
        (1, "artist.getSimilar", 10, None, None, 1, 200, {"similarartists": {"artist": [
            {"name": "Ana", "match": "1", "mbid": "m1"}, {"name": "Bo"}, {"name": "Cy", "match": "0", "mbid": ""},
            {"name": "", "match": "0.5"}, {"name": "Di", "match": "high"}, {"name": "Ed", "match": "0.25"}]}}),
        (2, "artist.getSimilar", 11, None, None, 1, 200, {"similarartists": {}}),
        (3, "artist.getSimilar", 12, None, None, 1, None, {"similarartists": {"artist": [{"name": "Ana", "match": "1"}]}})])
    assert _rows(R.decode_similar_edges(landed)) == [
        (1, 10, 1, "Ana", "m1", 1.0), (1, 10, 3, "Cy", None, 0.0), (1, 10, 6, "Ed", None, 0.25)]


def test_new_dimension_values_get_the_next_ids(spark):
    known = spark.createDataFrame([(1, "rock", dt.date(2026, 1, 4)), (5, "Hip-Hop", dt.date(2026, 1, 4))], SCHEMAS["genres"])
    values = spark.createDataFrame([("rock",), ("hip-hop",), ("jazz",), ("jazz",)], "genre string")
    once = loads.upsert_dimension(known, values, "genre", dt.date(2026, 8, 23))
    rows = {r.genre: (r.id, r.fetched_at) for r in once.collect()}
    assert once.count() == 4 and rows["rock"] == (1, dt.date(2026, 1, 4)) and rows["Hip-Hop"] == (5, dt.date(2026, 1, 4))
    assert {rows["hip-hop"], rows["jazz"]} == {(6, dt.date(2026, 8, 23)), (7, dt.date(2026, 8, 23))}
    assert _rows(loads.upsert_dimension(once, values, "genre", dt.date(2026, 8, 30))) == _rows(once)
