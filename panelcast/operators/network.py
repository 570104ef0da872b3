"""Does an artist's place in the similarity network go with its growth?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.ranking import checkpointed, salted_join

# Chance that the walker jumps back to a large artist at each step.
JUMP = 0.15
# Largest error of a proximity, as a share of its value.
ACCURACY = 0.0005
# Bands from this one on hold the large artists.
LARGE_BAND_SORT = config.SMALL_BAND_MAX_SORT + 1


def _within(edges: DataFrame, base: DataFrame) -> DataFrame:
    """Pairs whose two ends are both in ``base``, with the size bands of both."""
    own = base.select("artist_id", F.col("size_band_sort").alias("own_sort"))
    other = base.select(F.col("artist_id").alias("similar_artist_id"), F.col("size_band_sort").alias("other_sort"))
    return salted_join(salted_join(edges, own, ["artist_id"], "inner"), other, ["similar_artist_id"], "inner")


def _expected_visits(links: DataFrame, starts: DataFrame, jump: float) -> DataFrame:
    """artist_id, visits: how often walkers sent out from each start visit an artist before they jump.

    Visits divided by an artist's total weight equal the weighted mean of its neighbours' values, damped by
    the chance of no jump, plus its own start.  Chebyshev iteration solves this in about a third of the steps
    that following the walkers would take.  As every value is a mean, the largest gap left in the equations,
    divided by ``jump``, bounds the error of every value.  Steps end once each artist within reach is reached
    and that bound is below ``ACCURACY`` of the smallest value, or at the limit of double precision."""
    stay = 1 - jump
    weights = links.groupBy("artist_id").agg(F.sum("similarity_score").alias("weight"))
    shares = checkpointed(salted_join(links, weights, ["artist_id"], "inner").select(
        "artist_id", "similar_artist_id", (F.col("similarity_score") / F.col("weight")).alias("share")))
    start = F.when(F.col("started"), 1 / F.col("weight")).otherwise(0.0)
    state = checkpointed(weights.join(starts.select("artist_id", F.lit(True).alias("started")), "artist_id", "left").select(
        "artist_id", "weight", start.alias("start"), start.alias("now"), F.lit(0.0).alias("before"), start.alias("value"),
        F.coalesce("started", F.lit(False)).alias("reached")))
    relax, reached = 1.0, -1
    while True:
        around = state.select(F.col("artist_id").alias("similar_artist_id"), "now", "reached")
        means = salted_join(shares, around, ["similar_artist_id"], "inner").groupBy("artist_id").agg(
            F.sum(F.col("share") * F.col("now")).alias("mean"), F.max("reached").alias("near"))
        value = F.col("start") + stay * F.col("mean")
        state = checkpointed(state.drop("value").join(means, "artist_id").select(
            "artist_id", "weight", "start", (relax * (value - F.col("before")) + F.col("before")).alias("now"),
            F.col("now").alias("before"), value.alias("value"), (F.col("reached") | F.col("near")).alias("reached")))
        gap = state.agg(F.max(F.abs(F.col("value") - F.col("before"))).alias("gap"), F.max("value").alias("largest"),
                        F.min(F.when(F.col("reached"), F.col("value"))).alias("smallest"),
                        F.count_if("reached").alias("reached")).first()
        if not gap.reached:
            break
        exact = gap.gap * stay / jump <= ACCURACY * gap.smallest or gap.gap <= 1e-15 * gap.largest
        if exact and gap.reached == reached:
            break
        reached = gap.reached
        relax = 2 / (2 - stay ** 2) if relax == 1.0 else 1 / (1 - stay ** 2 * relax / 4)
    return state.select("artist_id", (F.col("value") * F.col("weight")).alias("visits"))


def network_proximity(edges: DataFrame, base: DataFrame, profile: DataFrame, jump: float = JUMP) -> DataFrame:
    """How close each artist of ``base`` is to the large artists over the whole network, beside its growth.

    A walker starts at a large artist, moves to neighbours in proportion to their similarity, and now and
    then (``jump``) jumps back to a large artist, all equally likely; from an artist without neighbours it
    always jumps.  ``proximity`` is the share of its steps spent at an artist: 0 where it never comes, null
    for all if there is no large artist.  ``edges`` holds both directions of every pair."""
    base = checkpointed(base.select("artist_id", "size_band", "size_band_sort"))
    links = checkpointed(_within(edges.where(F.col("similarity_score") > 0), base).select(
        "artist_id", "similar_artist_id", "similarity_score"))
    large = base.where(F.col("size_band_sort") >= LARGE_BAND_SORT).select("artist_id")
    visits = _expected_visits(links, large, jump)
    # A large artist without neighbours is left at once: one visit per start.
    known = base.join(visits, "artist_id", "left").withColumn("visits", F.coalesce(
        "visits", F.when(F.col("size_band_sort") >= LARGE_BAND_SORT, 1.0).otherwise(0.0)))
    total = known.agg(F.sum("visits").alias("total"))
    return (known.crossJoin(F.broadcast(total)).join(profile.select("artist_id", "total_pct_growth"), "artist_id", "left")
            .select("artist_id", "size_band", F.when(F.col("total") > 0, F.col("visits") / F.col("total")).alias("proximity"),
                    "total_pct_growth"))


def growth_drivers(edges: DataFrame, base: DataFrame, profile: DataFrame,
                   min_weeks: int = config.MIN_WEEKS_FOR_GROWTH) -> DataFrame:
    """Least squares of log listener growth on log starting size, the number of larger neighbours and one
    constant per primary genre (artists without one are a group too): term, genre, artists, estimate, std_error.

    Each genre is reduced to its counts, means and centred products in one pass, so the data meet the model as
    one row per genre.  Estimates that the data leave open are null, and so is ``std_error`` where no artist is
    left over to measure the noise."""
    larger = _within(edges, base).where("other_sort > own_sort").groupBy("artist_id").agg(F.count("*").alias("larger"))
    rows = (profile.where((F.col("weeks_tracked") >= min_weeks) & (F.col("starting_listeners") > 0) & (F.col("latest_listeners") > 0))
            .join(larger, "artist_id", "left")
            .select(F.col("primary_genre").alias("genre"), F.log(F.col("latest_listeners") / F.col("starting_listeners")).alias("y"),
                    F.log("starting_listeners").alias("a"), F.coalesce("larger", F.lit(0)).cast("double").alias("b")))
    n, products = F.count(F.lit(1)), ("aa", "ab", "bb", "ay", "by", "yy")
    groups = checkpointed(rows.groupBy("genre").agg(
        n.alias("artists"), *[F.avg(c).alias(c) for c in "aby"], *[(F.covar_pop(*p) * n).alias(p) for p in products]))
    s = groups.agg(F.sum("artists").alias("n"), F.count("*").alias("genres"), *[F.sum(p).alias(p) for p in products]).first()
    schema = "term string, genre string, artists bigint, estimate double, std_error double"
    if not s.n:
        return groups.sparkSession.createDataFrame([], schema)
    # Inverse of the centred products, and the directions (size, neighbours) in which the data say nothing.
    det = s.aa * s.bb - s.ab ** 2
    if det > 1e-10 * s.aa * s.bb:
        inverse, unknown = (s.bb / det, -s.ab / det, s.aa / det), []
    elif s.aa > 0:
        inverse, unknown = (1 / s.aa, 0.0, 0.0), [(-s.ab / s.aa, 1.0)]
    elif s.bb > 0:
        inverse, unknown = (0.0, 0.0, 1 / s.bb), [(1.0, 0.0)]
    else:
        inverse, unknown = (0.0, 0.0, 0.0), [(1.0, 0.0), (0.0, 1.0)]
    vaa, vab, vbb = inverse
    size, neighbors = vaa * s.ay + vab * s.by, vab * s.ay + vbb * s.by
    spare = s.n - s.genres - 2 + len(unknown)
    noise = max(s.yy - size * s.ay - neighbors * s.by, 0.0) / spare if spare > 0 else None

    def terms(rows, name, genre, artists, estimate, variance, known):
        error = F.sqrt(F.lit(noise).cast("double") * variance)
        return rows.select(F.lit(name).alias("term"), genre.cast("string").alias("genre"), artists.cast("bigint").alias("artists"),
                           F.when(known, estimate).alias("estimate"), F.when(known, error).alias("std_error"))

    def slope(name, i, estimate, variance):
        known = all(abs(direction[i]) < 1e-9 for direction in unknown)
        return terms(groups.sparkSession.range(1), name, F.lit(None), F.lit(s.n), F.lit(estimate), F.lit(variance), F.lit(known))

    a, b, settled = F.col("a"), F.col("b"), F.lit(True)
    for da, db in unknown:
        settled = settled & (F.abs(da * a + db * b) < 1e-9)
    constants = terms(groups, "genre", F.col("genre"), F.col("artists"), F.col("y") - size * a - neighbors * b,
                      1 / F.col("artists") + vaa * a * a + 2 * vab * a * b + vbb * b * b, settled)
    return slope("size", 0, size, vaa).unionByName(slope("larger_neighbors", 1, neighbors, vbb)).unionByName(constants)
