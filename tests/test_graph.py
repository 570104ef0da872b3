"""Neighbour ranking equals a plain window over all safe pairs (no hot-key handling)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast import jobs


def test_top_neighbors_equals_brute_force(spark, sf001):
    m = jobs.models(spark, sf001)
    got = m.top_neighbors.select("artist_id", "similar_artist_id", "rank")
    safe = m.artist_profile.where("is_display_safe")
    nb = m.search_table.select(F.col("artist_id").alias("similar_artist_id"), "latest_listeners")
    pairs = (m.symmetric_edges.join(safe.select("artist_id"), "artist_id", "left_semi").join(nb, "similar_artist_id")
             .join(safe.select(F.col("artist_id").alias("similar_artist_id")), "similar_artist_id", "left_semi"))
    w = Window.partitionBy("artist_id").orderBy(F.desc("similarity_score"), F.desc("latest_listeners"),
                                                "similar_artist_id")
    want = pairs.withColumn("rank", F.row_number().over(w)).where("rank <= 20").select(
        "artist_id", "similar_artist_id", "rank")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_similarity_network_keeps_self_loops_and_drops_null_targets(spark, sf001):
    m = jobs.models(spark, sf001)
    net = m.similarity_network
    edges = m.t.artist_similarities
    base_ids = m.artist_base.select("artist_id")
    want = (edges.where("similar_artist_id is not null").join(base_ids, "artist_id", "left_semi")
            .join(base_ids.withColumnRenamed("artist_id", "similar_artist_id"), "similar_artist_id", "left_semi"))
    assert net.count() == want.count()
    assert net.where("artist_id = similar_artist_id").count() == want.where("artist_id = similar_artist_id").count()
