"""Decoding landed API responses.

Responses are landed as raw rows (method, lookup, attempt, HTTP status, JSON body).
Bodies are parsed with explicit schemas whose leaves are all strings, because the
API sends counters and ranks as strings; values are then checked and cast with
``try_cast``, so malformed entries become nulls and are skipped, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config

_S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


ENTRY = _struct(name=_S, mbid=_S, match=_S, **{"@attr": _struct(rank=_S)})
BODY_SCHEMA = _struct(
    error=_S, message=_S,
    artist=_struct(name=_S, mbid=_S, stats=_struct(listeners=_S, playcount=_S)),
    artists=_struct(artist=T.ArrayType(ENTRY)),
    topartists=_struct(artist=T.ArrayType(ENTRY)),
    similarartists=_struct(artist=T.ArrayType(ENTRY)),
    tags=_struct(tag=T.ArrayType(_struct(name=_S))),
)

INT_TEXT = r"^-?[0-9]+$"


def parse_body(col: str = "body") -> Column:
    return F.from_json(F.col(col), BODY_SCHEMA)


def int_text(col: Column) -> Column:
    """The integer in a string that holds exactly an integer, else null."""
    return F.when(col.rlike(INT_TEXT), col.try_cast("bigint"))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Exact replays (same seq) count once."""
    return responses.dropDuplicates(["seq"])


def body_error_code(parsed: Column) -> Column:
    """The body's numeric ``error`` field, or null."""
    e = parsed["error"]
    return F.when(e.rlike(r"^-?[0-9]+(\.0+)?$"), F.regexp_extract(e, r"^(-?[0-9]+)", 1).try_cast("int"))


def outcome(status: Column, error_code: Column) -> Column:
    """ok / retryable / not_found / fatal; the HTTP status is tested before the body."""
    return (F.when(status.isNull() | status.isin(*config.RETRYABLE_HTTP), "retryable")
            .when(status >= 400, "fatal")
            .when(error_code.isin(*config.RETRYABLE_BODY_ERRORS), "retryable")
            .when(error_code == config.NOT_FOUND_ERROR, "not_found")
            .when(error_code.isNotNull(), "fatal")
            .otherwise("ok"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct seq with its body error code and outcome."""
    r = distinct_responses(responses).withColumn("_b", parse_body())
    code = body_error_code(F.col("_b"))
    return r.select("seq", "method", "artist_id", "attempt", "http_status", code.alias("error_code"),
                    outcome(F.col("http_status"), code).alias("outcome"))


def _ok_bodies(responses: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    """Distinct responses of ``methods`` with HTTP 200 and no error field, parsed."""
    r = distinct_responses(responses.where(F.col("method").isin(*methods) & (F.col("http_status") == 200)))
    r = r.withColumn("_b", parse_body())
    return r.where(F.col("_b").isNotNull() & F.col("_b.error").isNull())


def _last_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The last attempt (highest attempt, then highest seq) per key."""
    w = Window.partitionBy(*keys).orderBy(F.desc("attempt"), F.desc("seq"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def empty_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def decode_chart_pages(responses: DataFrame) -> DataFrame:
    """page, rank (1-based position in the page), name, mbid of every chart entry."""
    pages = _last_per(_ok_bodies(responses, ("chart.getTopArtists",)), ["page"])
    e = pages.select("page", "seq", F.posexplode("_b.artists.artist").alias("pos", "e"))
    return e.select(F.col("page").cast("int"), (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.name").alias("name"), empty_to_null(F.col("e.mbid")).alias("mbid"))


def decode_tag_vocabulary(responses: DataFrame, stoplist=config.TAG_STOPLIST,
                          limit: int = config.TAG_VOCABULARY_LIMIT) -> DataFrame:
    """genre, position: the last successful top-tags list, trimmed and lower-cased, first
    occurrence kept, non-genre tags removed, then the first ``limit``.  One list of at
    most a few hundred tags, so the final numbering window is small."""
    r = _ok_bodies(responses, ("chart.getTopTags",)).where(F.col("_b.tags.tag").isNotNull())
    last = r.withColumn("_k", F.struct(F.col("attempt"), F.col("seq"))).orderBy(F.desc("_k")).limit(1)
    tags = last.select(F.posexplode("_b.tags.tag").alias("pos", "t")).select(
        "pos", F.lower(F.trim(F.col("t.name"))).alias("genre")).where(F.col("genre").isNotNull())
    first = tags.groupBy("genre").agg(F.min("pos").alias("pos"))
    kept = first.where(~F.col("genre").isin(*stoplist))
    w = Window.orderBy("pos")
    return kept.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= limit).select("genre", "position")


def _members(r: DataFrame) -> DataFrame:
    e = r.select("*", F.posexplode("_b.topartists.artist").alias("pos", "e"))
    rank = int_text(F.col("e.@attr.rank"))
    return e.where((F.length(F.col("e.name")) > 0) & rank.isNotNull()).select(
        "seq", "method", "subject", F.col("e.name").alias("name"), empty_to_null(F.col("e.mbid")).alias("mbid"),
        rank.try_cast("int").alias("rank"), (F.col("pos") + 1).alias("position"))


def decode_genre_members(responses: DataFrame) -> DataFrame:
    """seq, kind, subject, name, mbid, rank of every well-formed top-artist entry of the
    per-genre (tag) and per-country (geo) lists."""
    r = _ok_bodies(responses, ("tag.getTopArtists", "geo.getTopArtists"))
    m = _members(r)
    kind = F.when(F.col("method") == "tag.getTopArtists", "genre").otherwise("country")
    return m.select("seq", kind.alias("kind"), "subject", "name", "mbid", "rank")


def similar_entries(r: DataFrame) -> DataFrame:
    e = r.select("*", F.posexplode("_b.similarartists.artist").alias("pos", "e"))
    score = F.col("e.match").try_cast("double")
    return e.where((F.length(F.col("e.name")) > 0) & score.isNotNull()).select(
        "seq", "artist_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("e.name").alias("similar_name"),
        empty_to_null(F.col("e.mbid")).alias("similar_mbid"), score.alias("similarity_score"))


def decode_similar_edges(responses: DataFrame) -> DataFrame:
    """seq, artist_id, position, similar_name, similar_mbid, similarity_score per entry."""
    return similar_entries(_ok_bodies(responses, ("artist.getSimilar",)))


def deciding_responses(classified: DataFrame) -> DataFrame:
    """Per artist the response that decides its fetch: the last attempt of each lookup;
    the mbid lookup decides unless it was not_found, then the name lookup (if any).  Responses
    of no or another lookup decide nothing; an artist that has no others gets nulls.
    ``classified`` holds artist_id, lookup, attempt, seq, outcome and any payload columns."""
    last = _last_per(classified, ["artist_id", "lookup"])
    payload = [c for c in last.columns if c not in ("artist_id", "lookup")]
    by = last.groupBy("artist_id").agg(
        F.max(F.when(F.col("lookup") == "mbid", F.struct(*payload))).alias("_m"),
        F.max(F.when(F.col("lookup") == "name", F.struct(*payload))).alias("_n"))
    use_mbid = F.col("_m").isNotNull() & ((F.col("_m.outcome") != "not_found") | F.col("_n").isNull())
    chosen = F.when(use_mbid, F.col("_m")).otherwise(F.col("_n"))
    return by.select("artist_id", chosen.alias("d")).select("artist_id", "d.*")


def info_outcomes(responses: DataFrame) -> DataFrame:
    """Classified artist.getInfo responses with their parsed counters."""
    r = distinct_responses(responses.where(F.col("method") == "artist.getInfo"))
    r = r.withColumn("_b", parse_body())
    code = body_error_code(F.col("_b"))
    return r.select("artist_id", "lookup", "attempt", "seq", "fetched_at",
                    outcome(F.col("http_status"), code).alias("outcome"),
                    int_text(F.col("_b.artist.stats.listeners")).alias("listeners"),
                    int_text(F.col("_b.artist.stats.playcount")).alias("playcount"))


def resolve_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """artist_id, listeners, playcount, error_code: counters with a null code on success,
    6 when the artist is gone, -1 to retry next run (including bad or missing stats)."""
    d = deciding_responses(info_outcomes(responses).where(F.col("artist_id").isNotNull()))
    loaded = (F.col("outcome") == "ok") & F.col("listeners").isNotNull() & F.col("playcount").isNotNull()
    code = F.when(loaded, F.lit(None)).when(F.col("outcome") == "not_found", F.lit(config.DEAD_ERROR_CODE)) \
        .otherwise(F.lit(config.RETRY_ERROR_CODE))
    return d.select("artist_id", F.when(loaded, F.col("listeners")).alias("listeners"),
                    F.when(loaded, F.col("playcount")).alias("playcount"), code.cast("int").alias("error_code"))
