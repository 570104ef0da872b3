"""Idempotent loads: artist identity, weekly snapshots, seeds, worklists and repairs.

Tables are never updated in place.  An insert is an anti join on the table's unique
key plus an append, so loading the same responses twice adds nothing; an update or
delete produces a new version of the table, written to a new folder.  Where several
writers could race, the first row by an explicit order (``seq``, list position)
wins.  New ids continue from the current maximum in a deterministic order.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.ranking import checkpointed, global_row_number, salted_join
from ..functions.text import identity_key
from ..sources import responses as R


# --- generic idempotent insert -------------------------------------------------------------
def insert_if_absent(table: DataFrame, rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Rows to append so that ``table`` gains each new key once: the first row per key by
    ``order`` (landing order such as seq, list position), minus keys already present.
    Existing rows are never updated, so inserting the same rows twice adds nothing."""
    if order:
        w = Window.partitionBy(*keys).orderBy(*order)
        rows = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    else:
        rows = rows.dropDuplicates(keys)
    return rows.join(table.select(*keys), keys, "left_anti")


def with_new_ids(table: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` in the columns of ``table``, with ids that continue from its current maximum in ``order``."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = global_row_number(rows, order, (), "_rn").crossJoin(F.broadcast(top))
    return numbered.withColumn("id", F.col("_max") + F.col("_rn")).select(*table.columns)


def append_with_ids(table: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """``table`` plus ``rows``, whose ids continue from its current maximum in ``order``."""
    return table.unionByName(with_new_ids(table, rows, order))


# --- tracked population and worklists --------------------------------------------------
def _ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("artist_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def tracked_population(artists: DataFrame, charts: DataFrame, genre_artists: DataFrame,
                       country_artists: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Artists present in charts, genre or country membership, or snapshot history (being
    only a similarity target does not count), with flags telling which."""
    flags = (_ids(charts).withColumn("in_charts", F.lit(True))
             .join(_ids(genre_artists).withColumn("in_genres", F.lit(True)), "id", "full")
             .join(_ids(country_artists).withColumn("in_countries", F.lit(True)), "id", "full")
             .join(_ids(snapshots).withColumn("has_history", F.lit(True)), "id", "full"))
    a = artists.select("id", (F.coalesce(F.col("last_error_code"), F.lit(0)) == config.DEAD_ERROR_CODE).alias("is_dead"))
    j = a.join(flags, "id")
    return j.select("id", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                            for c in ("in_charts", "in_genres", "in_countries", "has_history")], "is_dead")


def tracked_ids(charts: DataFrame, genre_artists: DataFrame, country_artists: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct ids of artists in any of the four tables."""
    return (_ids(charts).unionByName(_ids(genre_artists)).unionByName(_ids(country_artists))
            .unionByName(_ids(snapshots)).distinct())


def snapshot_worklist(artists: DataFrame, snapshots: DataFrame, charts: DataFrame, genre_artists: DataFrame,
                      country_artists: DataFrame, snapshot_date: dt.date, limit: int | None = None) -> DataFrame:
    """Tracked, not dead artists with no snapshot on ``snapshot_date``: what a resumed
    weekly load still has to fetch (the ``limit`` lowest ids when limited)."""
    tracked = tracked_ids(charts, genre_artists, country_artists, snapshots)
    done = snapshots.where(F.col("snapshot_date") == F.lit(snapshot_date)).select(F.col("artist_id").alias("id"))
    a = artists.where(~F.col("last_error_code").eqNullSafe(config.DEAD_ERROR_CODE)).select("id", "name", "mbid")
    out = a.join(tracked, "id", "left_semi").join(done, "id", "left_anti")
    return out.orderBy("id").limit(limit) if limit is not None else out


def similarity_worklist(artists: DataFrame, snapshots: DataFrame, charts: DataFrame, genre_artists: DataFrame,
                        country_artists: DataFrame, edges: DataFrame, limit: int | None = None) -> DataFrame:
    """Tracked artists without outgoing similarity edges, charted first, then by best chart
    position, then id; numbered with exact global row numbers."""
    tracked = tracked_ids(charts, genre_artists, country_artists, snapshots)
    has_edges = edges.select(F.col("artist_id").alias("id"))
    best = charts.groupBy(F.col("artist_id").alias("id")).agg(
        F.min((F.col("page") - 1) * config.CHART_PAGE_SIZE + F.col("rank")).cast("bigint").alias("_best"))
    a = (artists.select("id", "name", "mbid").join(tracked, "id", "left_semi").join(has_edges, "id", "left_anti")
         .join(best, "id", "left"))
    a = a.select("id", "name", "mbid", F.col("_best").isNull().alias("_uncharted"),
                 F.coalesce("_best", F.lit(999999).cast("bigint")).alias("best_position"))
    if limit is not None:
        a = a.orderBy("_uncharted", "best_position", "id").limit(limit)
    numbered = global_row_number(a, ["_uncharted", "best_position", "id"], (), "position")
    return numbered.select(F.col("position").cast("bigint"), "id", "name", "mbid", "best_position")


# --- artist identity ------------------------------------------------------------------
def mentions_from_responses(responses: DataFrame) -> DataFrame:
    """Every decodable artist name in chart, tag, geo and similar lists, in landing order:
    seq, position, name, mbid."""
    chart = R._ok_bodies(responses, ("chart.getTopArtists",)).select(
        "seq", F.posexplode("_b.artists.artist").alias("pos", "e")).where(F.length(F.col("e.name")) > 0).select(
        "seq", (F.col("pos") + 1).alias("position"), F.col("e.name").alias("name"),
        R.empty_to_null(F.col("e.mbid")).alias("mbid"))
    members = R._members(R._ok_bodies(responses, ("tag.getTopArtists", "geo.getTopArtists"))).select(
        "seq", "position", "name", "mbid")
    similar = R.similar_entries(R._ok_bodies(responses, ("artist.getSimilar",))).select(
        "seq", "position", F.col("similar_name").alias("name"), F.col("similar_mbid").alias("mbid"))
    return chart.unionByName(members).unionByName(similar)


def first_come(claims: DataFrame) -> DataFrame:
    """Serve ``claims`` (name_key, mbid, at) one by one in order of ``at``: a claim is granted if neither its
    key nor its mbid has been served before.  Returns the granted ones.

    A claim that is the earliest left for its key and for its mbid is granted whatever happens elsewhere, so
    each round grants all of those at once and drops what they rule out.  The earliest claim of all is always
    among them, and few rounds are needed unless losers keep meeting."""
    granted, left = None, checkpointed(claims)
    while not left.isEmpty():
        of_key = left.groupBy("name_key").agg(F.min(F.struct("at", "mbid")).alias("c")).select("name_key", "c.mbid", "c.at")
        of_mbid = left.groupBy("mbid").agg(F.min("at").alias("at"))
        won = checkpointed(of_key.join(of_mbid, ["mbid", "at"]).select("name_key", "mbid", "at"))
        granted = won if granted is None else granted.unionByName(won)
        left = checkpointed(left.join(won.select("name_key"), "name_key", "left_anti").join(won.select("mbid"), "mbid", "left_anti"))
    return left if granted is None else granted


def upsert_artists(artists: DataFrame, mentions: DataFrame, above: int = 0,
                   order: tuple[str, ...] = ("seq", "position")) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Get-or-create artists for name mentions (name, mbid and the columns of ``order``).

    The result is that of taking the mentions one by one in ``order``.  A mention belongs to the artist with its
    identity key ``lower(trim(name))``, the lowest id if several have it; a new key becomes a new artist with
    the spelling of its first mention and an id above all others and ``above``.  An artist without an mbid takes
    the mention's, unless another artist holds that by then; a later mention may still fill it.  Mentions
    without a name are left out.

    Returns (artists after the upsert, id_map, rejects): id_map has name_key, artist_id, is_new and mbid of every
    key mentioned; rejects are the mentions whose mbid another artist held by then."""
    at = F.struct(*order)
    m = mentions.select(*order, "name", "mbid", identity_key("name").alias("name_key")).where(F.length("name_key") > 0)
    a = artists.withColumn("name_key", identity_key("name"))
    existing = a.groupBy("name_key").agg(F.min("id").alias("_eid"), F.min_by("mbid", "id").alias("_cur"))
    keys = checkpointed(m.groupBy("name_key").agg(F.min(at).alias("_first"), F.min_by("name", at).alias("_name"))
                        .join(existing, "name_key", "left"))
    top = artists.agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(above)).alias("_max"))
    new = keys.where(F.col("_eid").isNull()).select("name_key", "_name", "_first.*")
    new = global_row_number(new, [*order, "name_key"], (), "_rn").crossJoin(F.broadcast(top)).select(
        "name_key", "_name", (F.col("_max") + F.col("_rn")).alias("_nid"))

    held = a.where(F.col("mbid").isNotNull()).groupBy("mbid").agg(F.min("id").alias("_low"), F.max("id").alias("_high"))
    named = m.where(F.length("mbid") > 0)
    unset = keys.where(F.col("_cur").isNull()).select("name_key")
    claims = (named.groupBy("name_key", "mbid").agg(F.min(at).alias("at"))
              .join(unset, "name_key", "left_semi").join(held, "mbid", "left_anti"))
    granted = first_come(claims)

    id_map = checkpointed(keys.join(new.select("name_key", "_nid"), "name_key", "left")
                          .join(granted.select("name_key", F.col("mbid").alias("_granted")), "name_key", "left")
                          .select("name_key", F.coalesce("_eid", "_nid").alias("artist_id"), F.col("_eid").isNull().alias("is_new"),
                                  F.coalesce("_cur", "_granted").alias("mbid"), "_granted", "_name"))
    added = id_map.where("is_new").select(
        F.col("artist_id").alias("id"), F.col("_name").alias("name"), "mbid", F.current_timestamp().alias("created_at"),
        F.lit(None).cast("int").alias("last_error_code"), F.lit(None).cast("timestamp").alias("last_error_at"))
    fills = id_map.where(~F.col("is_new") & F.col("_granted").isNotNull()).select(F.col("artist_id").alias("id"), F.col("_granted").alias("_fill"))
    updated = artists.join(fills, "id", "left").withColumn("mbid", F.coalesce("mbid", "_fill"))
    after = updated.select(*artists.columns).unionByName(added.select(*artists.columns))

    id_map = id_map.select("name_key", "artist_id", "is_new", "mbid")
    since = granted.join(id_map.select("name_key", "artist_id"), "name_key").select(
        "mbid", F.col("artist_id").alias("_low"), F.col("artist_id").alias("_high"), F.col("at").alias("_since"))
    holders = held.withColumn("_since", F.lit(None).cast(since.schema["_since"].dataType)).unionByName(since)
    mine = F.col("artist_id")
    rejects = (salted_join(named, id_map.select("name_key", "artist_id"), ["name_key"], "inner").join(holders, "mbid")
               .where(((F.col("_low") != mine) | (F.col("_high") != mine)) & (F.col("_since").isNull() | (F.col("_since") < at)))
               .select(*order, "name", "mbid", "name_key").distinct())
    return after, id_map, rejects


def resolve_names(id_map: DataFrame, df: DataFrame, name_col: str = "name", out: str = "artist_id") -> DataFrame:
    """Attach the artist id of each row's name (by identity key)."""
    m = id_map.select("name_key", F.col("artist_id").alias(out), F.col("is_new").alias("_is_new"))
    return df.withColumn("name_key", identity_key(name_col)).join(m, "name_key", "left")


# --- weekly snapshot load ----------------------------------------------------------------
def week_sunday(col) -> F.Column:
    """The Sunday on or before a date column (Spark's dayofweek: Sunday = 1)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.dayofweek(c) - 1)


def utc_date(ts_col) -> F.Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def weekly_outcomes(artists: DataFrame, snapshots: DataFrame, responses: DataFrame, run_date: dt.date) -> DataFrame:
    """Per artist with responses in the run week [run_date, run_date + 7 days) and no
    snapshot on run_date: the deciding outcome (loaded, dead or retry) and counters."""
    start = calendar.timegm(run_date.timetuple())
    first, end = (F.timestamp_seconds(F.lit(s)) for s in (start, start + 7 * 86_400))
    run = responses.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < end))
    d = R.deciding_responses(R.info_outcomes(run).where(F.col("artist_id").isNotNull()))
    loaded = (F.col("outcome") == "ok") & F.col("listeners").isNotNull() & F.col("playcount").isNotNull()
    state = F.when(loaded, "loaded").when(F.col("outcome") == "not_found", "dead").otherwise("retry")
    out = d.select("artist_id", F.lit(run_date).alias("snapshot_date"),
                   F.when(loaded, F.col("listeners")).alias("listeners"),
                   F.when(loaded, F.col("playcount")).alias("playcount"), state.alias("outcome"),
                   F.col("fetched_at").alias("_decided_at"))
    done = snapshots.where(F.col("snapshot_date") == F.lit(run_date)).select("artist_id")
    return (out.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
            .join(done, "artist_id", "left_anti"))


def weekly_snapshot_load(artists: DataFrame, snapshots: DataFrame, responses: DataFrame,
                         run_date: dt.date) -> DataFrame:
    """artist_id, snapshot_date, listeners, playcount, outcome for one weekly run."""
    return weekly_outcomes(artists, snapshots, responses, run_date).drop("_decided_at")


def new_snapshot_rows(outcomes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot rows to append: loaded outcomes whose (artist_id, date) is absent, with ids
    continuing from the current maximum in artist order."""
    fresh = insert_if_absent(snapshots, outcomes.where(F.col("outcome") == "loaded"), ["artist_id", "snapshot_date"])
    max_id = snapshots.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = global_row_number(fresh, ["artist_id", "snapshot_date"], (), "_rn")
    return numbered.crossJoin(F.broadcast(max_id)).select(
        (F.col("_max") + F.col("_rn")).alias("id"), "artist_id", "listeners", "playcount", "snapshot_date")


def mark_dead(artists: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Artists with ``last_error_code`` 6 and ``last_error_at`` (the deciding response's
    time, so a rerun writes the same value) set for dead outcomes."""
    dead = outcomes.where(F.col("outcome") == "dead").select(F.col("artist_id").alias("id"),
                                                              F.col("_decided_at").alias("_at"))
    j = artists.join(dead, "id", "left")
    return j.select(*[F.when(F.col("_at").isNotNull(), F.lit(config.DEAD_ERROR_CODE)).otherwise(F.col(c)).alias(c)
                      if c == "last_error_code" else
                      F.coalesce(F.col("_at"), F.col(c)).alias(c) if c == "last_error_at" else F.col(c)
                      for c in artists.columns])


# --- seeds -------------------------------------------------------------------------------
def chart_entries(responses: DataFrame) -> DataFrame:
    """seq, position, name, mbid, page and rank of the deciding chart pages."""
    pages = R._last_per(R._ok_bodies(responses, ("chart.getTopArtists",)), ["page"]).select("page", "seq")
    return R.decode_chart_pages(responses).join(pages, "page").select(
        "seq", F.col("rank").alias("position"), "name", "mbid", "page", "rank")


def new_chart_rows(found: DataFrame, charts: DataFrame, run_date: dt.date) -> DataFrame:
    """Chart positions for ``run_date`` of resolved chart entries that ``charts`` lacks."""
    rows = found.select("artist_id", "page", "rank", F.lit(run_date).alias("snapshot_date"), F.col("_is_new").alias("is_new_artist"))
    return insert_if_absent(charts, rows, ["artist_id", "page", "rank", "snapshot_date"])


def seed_chart_artists(responses: DataFrame, artists: DataFrame, charts: DataFrame, run_date: dt.date):
    """(new chart rows, artists after the upsert): chart entries for ``run_date`` not yet in
    ``weekly_charts`` (artist_id, page, rank, snapshot_date, is_new_artist).  Entries without a name are skipped."""
    entries = chart_entries(responses)
    new_artists, id_map, _ = upsert_artists(artists, entries)
    return new_chart_rows(resolve_names(id_map, entries).where(F.col("artist_id").isNotNull()), charts, run_date), new_artists


def new_dimension_rows(dim: DataFrame, values: DataFrame, value_col: str, fetched_at: dt.date) -> DataFrame:
    """Rows for the values that ``dim`` lacks, with ids above its maximum in value order.  The vocabulary is
    small (tags, countries)."""
    new = values.select(value_col).distinct().join(dim.select(value_col), value_col, "left_anti")
    max_id = dim.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = new.withColumn("_rn", F.row_number().over(Window.orderBy(value_col)))
    return numbered.crossJoin(max_id).select((F.col("_max") + F.col("_rn")).alias("id"), value_col,
                                             F.lit(fetched_at).alias("fetched_at")).select(*dim.columns)


def upsert_dimension(dim: DataFrame, values: DataFrame, value_col: str, fetched_at: dt.date) -> DataFrame:
    """Get-or-create by exact value: existing ids and dates stay, new values are added."""
    return dim.unionByName(new_dimension_rows(dim, values, value_col, fetched_at))


def genre_vocabulary(responses: DataFrame) -> DataFrame:
    """The landed genre vocabulary as ``subject``."""
    return R.decode_tag_vocabulary(responses).select(F.col("genre").alias("subject"))


def member_entries(responses: DataFrame, method: str, subjects: DataFrame) -> DataFrame:
    """seq, position, name, mbid, subject and rank of the well-formed entries of the given lists."""
    members = R._members(R._ok_bodies(responses, (method,))).join(subjects, "subject", "left_semi")
    return members.select("seq", F.col("position").cast("int"), "name", "mbid", "subject", "rank")


def new_member_rows(found: DataFrame, members: DataFrame, dimension: DataFrame, value: str) -> DataFrame:
    """Memberships (``value``, artist_id, rank_in_``value``) of resolved entries that ``members`` lacks; of
    repeated pairs the lowest rank counts."""
    rows = found.groupBy(F.col("subject").alias(value), "artist_id").agg(F.min("rank").cast("int").alias(f"rank_in_{value}"))
    known = members.join(dimension.select(F.col("id").alias(f"{value}_id"), value), f"{value}_id").select(value, "artist_id")
    return insert_if_absent(known, rows, [value, "artist_id"])


def seed_genre_artists(responses: DataFrame, artists: DataFrame, genres: DataFrame, genre_artists: DataFrame,
                       run_date: dt.date):
    """(new memberships genre, artist_id, rank_in_genre; genres after; artists after)."""
    vocab = genre_vocabulary(responses)
    members = member_entries(responses, "tag.getTopArtists", vocab)
    new_genres = upsert_dimension(genres, vocab.withColumnRenamed("subject", "genre"), "genre", run_date)
    new_artists, id_map, _ = upsert_artists(artists, members)
    found = resolve_names(id_map, members).where(F.col("artist_id").isNotNull())
    return new_member_rows(found, genre_artists, genres, "genre"), new_genres, new_artists


def seed_country_artists(responses: DataFrame, artists: DataFrame, countries: DataFrame,
                         country_artists: DataFrame):
    """(new memberships country, artist_id, rank_in_country; artists after)."""
    members = member_entries(responses, "geo.getTopArtists", countries.select(F.col("country").alias("subject")))
    new_artists, id_map, _ = upsert_artists(artists, members)
    found = resolve_names(id_map, members).where(F.col("artist_id").isNotNull())
    return new_member_rows(found, country_artists, countries, "country"), new_artists


def seed_similar_artists(responses: DataFrame, artists: DataFrame, edges: DataFrame, run_date: dt.date):
    """(new edges artist_id, similar_artist_id, similar_name, similar_mbid, similarity_score,
    fetched_at; artists after): the deciding similar-artist response per source artist."""
    # Successful responses only (HTTP 200, no error field); per source artist the last
    # attempt of each lookup, the mbid lookup preferred (a not-found mbid has no such row).
    ok = R._ok_bodies(responses, ("artist.getSimilar",)).where(F.col("artist_id").isNotNull())
    last = R._last_per(ok, ["artist_id", "lookup"])
    w = Window.partitionBy("artist_id").orderBy(F.when(F.col("lookup") == "mbid", 0).otherwise(1), F.desc("seq"))
    d = last.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    entries = R.similar_entries(d)
    first = entries.withColumn("_r", F.row_number().over(
        Window.partitionBy("artist_id", "similar_name").orderBy("position"))).where(F.col("_r") == 1)
    new_artists, id_map, _ = upsert_artists(artists, first.select(
        "seq", "position", F.col("similar_name").alias("name"), F.col("similar_mbid").alias("mbid")))
    rows = resolve_names(id_map, first, "similar_name", "similar_artist_id").select(
        "artist_id", "similar_artist_id", "similar_name", "similar_mbid", "similarity_score",
        F.lit(run_date).alias("fetched_at"))
    out = insert_if_absent(edges, rows, ["artist_id", "similar_name"])
    return out, new_artists


# --- repairs -----------------------------------------------------------------------------
def dedupe_artists(artists: DataFrame, snapshots: DataFrame, edges: DataFrame, charts: DataFrame,
                   genre_artists: DataFrame, country_artists: DataFrame) -> dict[str, DataFrame]:
    """Merge artists sharing ``lower(trim(name))``: the lowest id survives; references are
    repointed, duplicate keys dropped (lowest id kept); losers and their snapshots go.
    Returns the report (``dupes``) and the new version of each table."""
    a = artists.withColumn("_key", identity_key("name"))
    w = Window.partitionBy("_key")
    tagged = a.withColumn("_survivor", F.min("id").over(w))
    dupe_map = tagged.where(F.col("id") != F.col("_survivor")).select(
        F.col("id").alias("loser_id"), F.col("_survivor").alias("survivor_id"))
    removed = snapshots.groupBy(F.col("artist_id").alias("loser_id")).agg(F.count(F.lit(1)).alias("snapshots_removed"))
    report = dupe_map.join(removed, "loser_id", "left").select(
        "loser_id", "survivor_id", F.coalesce("snapshots_removed", F.lit(0)).cast("bigint").alias("snapshots_removed"))
    m = dupe_map

    def repoint(df: DataFrame, col: str) -> DataFrame:
        j = df.join(m.withColumnRenamed("loser_id", col), col, "left")
        return j.withColumn(col, F.coalesce("survivor_id", col)).drop("survivor_id").select(*df.columns)

    def keep_lowest(df: DataFrame, keys: list[str]) -> DataFrame:
        ww = Window.partitionBy(*keys).orderBy("id")
        return df.withColumn("_r", F.row_number().over(ww)).where(F.col("_r") == 1).drop("_r")

    losers = dupe_map.select(F.col("loser_id").alias("id"))
    out = {
        "dupes": report,
        "artists": artists.join(losers, "id", "left_anti"),
        "artist_snapshots": snapshots.join(losers.withColumnRenamed("id", "artist_id"), "artist_id", "left_anti"),
        "artist_similarities": keep_lowest(repoint(repoint(edges, "artist_id"), "similar_artist_id"),
                                           ["artist_id", "similar_name"]),
        "weekly_charts": keep_lowest(repoint(charts, "artist_id"), ["artist_id", "page", "rank", "snapshot_date"]),
        "genre_artists": keep_lowest(repoint(genre_artists, "artist_id"), ["genre_id", "artist_id"]),
        "country_artists": keep_lowest(repoint(country_artists, "artist_id"), ["country_id", "artist_id"]),
    }
    return out


def prune_orphan_artists(artists: DataFrame, snapshots: DataFrame, charts: DataFrame, genre_artists: DataFrame,
                         country_artists: DataFrame, edges: DataFrame) -> dict[str, DataFrame]:
    """Delete artists with no snapshot, chart, genre or country row and every edge touching
    them.  Returns the report (``orphans``: id, edges_removed) and the new tables."""
    used = tracked_ids(charts, genre_artists, country_artists, snapshots)
    # Written once: each of the results would otherwise find them anew, with many more rows in memory at a time.
    o = checkpointed(artists.select("id").join(used, "id", "left_anti"))
    # An edge counts once for each artist at its ends, so edges are added up before they meet the orphans.
    ends = edges.select(F.explode(F.array_distinct(F.array("artist_id", "similar_artist_id"))).alias("id"))
    counts = ends.groupBy("id").agg(F.count(F.lit(1)).alias("edges_removed"))
    report = o.join(counts, "id", "left").select("id", F.coalesce("edges_removed", F.lit(0)).cast("bigint").alias("edges_removed"))
    kept_edges = (edges.join(o.select(F.col("id").alias("artist_id")), "artist_id", "left_anti")
                  .join(o.select(F.col("id").alias("similar_artist_id")), "similar_artist_id", "left_anti"))
    return {"orphans": report, "artists": artists.join(o, "id", "left_anti"),
            "artist_similarities": kept_edges.select(*edges.columns)}
