"""Chat transcripts from trees of replies.

Iterated self-joins double the known part of every root-to-leaf path, so a thread of n replies
takes log2(n) rounds.  Branches are ranked by the mean score of their messages, and each chosen one is
written as one conversation:

    ### User: text</turn>
    ### Assistant: text</turn>

Inside texts, a backslash is doubled, and one is put into anything that could read as a control
string, so the original comes back exactly.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import has_rows, materialized

NAMED = ("user", "assistant", "system")
END = "</turn>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), "(?<=#)#", "\\\\#")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _label(role: Column) -> Column:
    """The common roles by name; any other is percent-encoded behind an equals sign."""
    return F.when(role.isin(*NAMED), F.initcap(role)).otherwise(
        F.concat(F.lit("="), F.url_encode(F.coalesce(role, F.lit("")))))


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """(tree_id, leaf, rank, message_id, turn): the messages of the ``branches`` best root-to-leaf paths
    of each tree, turn counting from 0 at the root."""
    nodes = messages.select("tree_id", "message_id", "parent_id", "score")
    known = nodes.select("tree_id", F.col("message_id").alias("above"))
    up = materialized(nodes.select("tree_id", "message_id", F.col("parent_id").alias("above")).join(known, ["tree_id", "above"]))
    inner = up.select("tree_id", F.col("above").alias("message_id")).distinct()
    # back: how many replies a message lies before the leaf.
    paths = nodes.join(inner, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("back"))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach, roots = 1, nodes.join(up, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    while reach <= largest and has_rows(up):
        further = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("above").alias("message_id"), (F.col("back") + reach).alias("back"))
        paths = materialized(paths.union(further))
        up = materialized(up.join(up.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next")),
                                  ["tree_id", "above"]).select("tree_id", "message_id", F.col("next").alias("above")))
        reach *= 2
    whole = paths.join(roots, ["tree_id", "message_id"]).select("tree_id", "leaf", F.col("back").alias("depth"))
    ranked = (paths.join(nodes, ["tree_id", "message_id"]).groupBy("tree_id", "leaf")
              .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score")).join(whole, ["tree_id", "leaf"])
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("depth"), "leaf")))
              .where(F.col("rank") <= branches))
    return paths.join(ranked.drop("score"), ["tree_id", "leaf"]).select(
        "tree_id", "leaf", "rank", "message_id", (F.col("depth") - F.col("back")).alias("turn"))


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path of each reply tree: tree_id, rank, formatted, and loss_spans, the (start,
    length) in code points of the assistant's texts in it.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role, text and score.  A message
    whose parent is null or missing is a root.  A null text is empty, a null score 0; rows without
    tree_id or message_id, and branches that run into a cycle, are left out.  Equal scores go to the longer
    path, then to the smaller leaf."""
    messages = messages.select("tree_id", "message_id", "parent_id", "role", "text", "score")
    text = escape(F.col("text"))
    head = F.concat(F.lit("### "), _label(F.col("role")), F.lit(": "))
    turns = (best_paths(messages, branches).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .select("tree_id", "rank", "turn", "role", head.alias("head"), text.alias("body"))
             .withColumn("piece", F.concat("head", "body", F.lit(END))))
    path = Window.partitionBy("tree_id", "rank").orderBy("turn")
    begins = F.sum(F.char_length("piece")).over(path) - F.char_length("piece") + F.char_length("head")
    span = F.when(F.col("role") == "assistant",
                  F.struct(begins.cast("int").alias("start"), F.char_length("body").alias("length")))
    whole = F.sort_array(F.collect_list(F.struct("turn", "piece", "span")))
    return (turns.withColumn("span", span).groupBy("tree_id", "rank").agg(whole.alias("turns"))
            .select("tree_id", "rank", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                    F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans")))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, as they were."""
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")

    def turn(piece: Column) -> Column:
        label = F.regexp_extract(piece, r"^### ([^:]*): ", 1)
        role = F.when(label.startswith("="), F.url_decode(F.substr(label, F.lit(2)))).otherwise(F.lower(label))
        return F.struct(role.alias("role"), unescape(F.regexp_replace(piece, r"^### [^:]*: ", "")).alias("text"))

    return F.transform(pieces, turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """The original text under the given spans, in order."""
    return unescape(F.array_join(F.transform(
        spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])), ""))


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees of one branch: each row replies to the one
    before it by turn, equal turns in the order of role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order))
            .select(F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(None).cast("double").alias("score")))
