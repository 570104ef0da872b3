"""A stored index of artist names for fuzzy search, extended as artists become searchable.

The index lies in the state folder of the loads (see ``panelcast.plans.state``): each update adds the names
that it lacks.  Its entries are partitioned by a hash of the trigram and sorted by trigram, so a search
reads only the partitions, and in them the row groups, that may hold trigrams of its texts.  Loads don't
rename artists; after a repair of the catalog, start an index in a new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import search as S
from ..sources.tables import Tables
from .state import TableState

ENTRIES, NAMES = "search_entries.new", "search_names.new"
PARTS = 32
# Files over which the entries of a partition are spread, as a few trigrams are in many names.
PART_FILES = 4


def _part(token: str = "token") -> Column:
    return F.pmod(F.xxhash64(token), F.lit(PARTS)).cast("int")


def update_search_index(tables: Tables, state_dir: str, searchable: DataFrame, name: str) -> None:
    """Add the artists of ``searchable`` (artist_id, name_norm) that the index lacks, in the step ``name``."""
    state = TableState(tables, state_dir, name)
    known = [path for step, path in state.versions(NAMES).items() if step < state.step]
    new = searchable.select("artist_id", "name_norm")
    if known:
        new = new.join(state.spark.read.parquet(*known), "artist_id", "left_anti")
    entries = S.name_entries(new).withColumn("part", _part()).repartition("part", F.pmod(F.hash("artist_id"), F.lit(PART_FILES)))
    state.save(ENTRIES, entries, ["part", "token"], ["part"])
    state.save(NAMES, new.select("artist_id"))


def _entries(state: TableState, parts: set[str] | None = None) -> DataFrame:
    """The entries, of the partitions ``parts`` only if given, with the step that added them."""
    schema = "token string, artist_id bigint, size int"
    read = [state.spark.createDataFrame([], f"{schema}, step string")]
    for step in state.versions(ENTRIES):
        paths = [path for part, path in state.parts(step, ENTRIES).items() if parts is None or part in parts]
        if paths:
            read.append(state.spark.read.schema(schema).parquet(*paths).withColumn("step", F.lit(step)))
    return reduce(DataFrame.unionByName, read)


def index_report(tables: Tables, state_dir: str) -> DataFrame:
    """Per trigram, the artists listed under it and how many of them came after the first build:
    trigram, artist_count, added_count."""
    state = TableState(tables, state_dir)
    later = F.col("step") > min(state.versions(ENTRIES))
    return (_entries(state).where(~F.col("token").startswith(S.START)).groupBy(F.col("token").alias("trigram"))
            .agg(F.count(F.lit(1)).alias("artist_count"), F.count_if(later).alias("added_count")))


def search_stored(requests: DataFrame, searchable: DataFrame, tables: Tables, state_dir: str) -> DataFrame:
    """``search_artists`` from the stored index."""
    tokens = S.text_tokens(S.searched_texts(S.parse_search_requests(requests)))
    parts = {f"part={r.part}" for r in tokens.select(_part().alias("part")).distinct().collect()}  # at most PARTS numbers
    return S.search_artists(requests, searchable, _entries(TableState(tables, state_dir), parts))
