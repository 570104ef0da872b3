"""Sequence packing, fill-in-the-middle and lexical search against brute force, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import fill_in_middle as fim
from panelcast.llm import jobs, lexical_search, packing

DOC = "doc_id long, text string, ids string, term int"  # the last two clash with names the operators use


def words(seed, n, stock="river stone amber cloud winter signal garden copper violet harbor".split()):
    r = random.Random(seed)
    return [r.choice(stock) + str(r.randrange(60)) for _ in range(n)]


ODD = [None, "", "  ", "one", " It's  a\n b <|endoftext|>x c ", "aaaaaaa É日本 ̈ 😀\t\xa0 x", " ".join(words(1, 9000)),
       "same text here", "same text here", "a<P>b c d", "a < b", "x" * 70_000 + " y"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)], DOC)


def test_packed_pieces_hold_the_ids_of_the_library(spark):
    texts = ODD + [" ".join(words(i, 20 + 37 * i % 900)) for i in range(150)]
    library = Tokenizer.from_file(jobs.word_vocabulary())
    rows = packing.pack_documents(docs(spark, texts), jobs.word_vocabulary(), end_id=1, length=512).collect()
    pieces, filled = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.start == 512 * r.piece
        pieces.setdefault(r.doc_id, {})[r.piece] = ids
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(pieces) == len(texts) + 1
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        got = pieces[doc_id]
        assert sum((got[i] for i in range(len(got))), []) == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(len(got[i]) == 512 for i in range(len(got) - 1))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(filled) <= math.ceil(sum(r.length for r in rows) / 512) + 2


def test_word_ids_equal_the_library():
    r = random.Random(8)
    parts = ["It's", "don'T", "Ärger", "fiancé", "e\u0301", "İzmir", "J\u030c", "ŉ", "x²", "12.5", "Σας", "a_b", "«no»", "...", "?!", "\n", "\t", " ",
             "<|EndOfText|>", "<|endoftext|>", "<", "|>", "日本", "😀", "o'clock", "\xa0", "\x1c", "½", "ＡＢ", "Ǆ", "ß", "ẞ", "'s", "'"]
    texts = ["".join(r.choice(parts) + r.choice(["", " ", "a"]) for _ in range(r.randrange(12))) for _ in range(4000)]
    encoder = packing.WordEncoder(jobs.word_vocabulary())
    assert encoder.by_piece
    library = Tokenizer.from_file(jobs.word_vocabulary())
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_nothing(spark):
    assert packing.pack_documents(docs(spark, []).limit(0), jobs.word_vocabulary(), end_id=1).count() == 0


def test_sequences_merge_over_several_rounds(spark):
    used = [random.Random(9).choice([10, 20, 30, 50, 60]) for _ in range(600)]
    table = spark.createDataFrame(list(enumerate(used)), "sequence_id long, used long")
    rows = packing.merge_sequences(table, 100, group=40).collect()
    filled = {}
    for r in rows:
        filled.setdefault(r.into, []).append((r.shift, used[r.sequence_id]))
    for places in filled.values():
        at = 0
        for shift, size in sorted(places):
            assert shift == at
            at += size
        assert at <= 100
    assert len(rows) == 600 and len(filled) <= 1.05 * sum(used) / 100


@pytest.mark.parametrize("offsets", [[], [3], range(0, 200_000, 2), range(100_000), [*range(5, 3000), 70_000, 70_002]])
def test_boundary_set_selects_by_rank(offsets):
    values = np.array(list(offsets), np.int64)
    chosen = fim.BoundarySet(values)
    assert [chosen.select(i) for i in range(0, len(values), 97)] == values[::97].tolist()
    assert chosen.size == len(values)


def test_boundary_set_uses_all_containers():
    kinds = [type(fim.BoundarySet(np.array(v)).containers[0]).__name__
             for v in ([1, 9, 20], range(0, 60_000, 2), range(60_000))]
    assert kinds == ["_Array", "_Bitmap", "_Runs"]


def test_fill_in_middle_equals_a_plain_version(spark):
    texts = ODD + [" ".join(words(i, i % 40)) + " " * (i % 3) for i in range(200)]
    cut = fim.fill_in_middle(docs(spark, texts)).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in cut.collect()}
    forms = Counter()
    for i, text in enumerate(texts):
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[8 * j:8 * j + 8], 16) for j in range(4))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            want = "plain", None, None, text
        elif h4 % 100 < 80:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(units), *want, text)
        forms[r.form] += 1
    assert min(forms["plain"], forms["spm"], forms["psm"]) > 5 and got[None].back == "no id"


def test_fill_in_middle_by_characters(spark):
    text = "é日本😀 abc" * 20_000
    rows = fim.fill_in_middle(docs(spark, [text] * 12), rate=100, units="characters")
    got = rows.where("doc_id is not null").withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert all(r.n == len(text) and r.form != "plain" and r.back == text for r in got)


def ranked(texts, items, k):
    """Every item against every document, by the formula of the module."""
    split = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for t in texts]
    counts = [Counter(s) for s in split]
    n, total = sum(1 for s in split if s), sum(map(len, split))
    df = Counter(t for c in counts for t in c)
    out = []
    for item, text in items:
        asked = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        scores = []
        for doc, c in enumerate(counts):
            m = 75 + 25 * len(split[doc]) * n // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                    for t in asked if t in c)
            if s > 0:
                scores.append((-s, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])]
    return out


def test_lexical_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 4000)
    r = random.Random(4)
    common = "the of and to in is".split()
    texts = ODD + [" ".join(r.choice(common) if r.random() < 0.5 else w for w in words(i, r.randrange(1, 300))) for i in range(400)]
    texts += texts[20:40]  # ties
    items = [(i, " ".join(words(1000 + i, 12) + r.choices(common, k=8)).upper()) for i in range(30)]
    items += [(90, None), (91, "..."), (92, "É日本, x"), (93, "unheard"), (94, "the the the river1")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOC).repartition(3)
    index = lexical_search.build_index(table)
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), 5).orderBy("item_id", "rank")
    assert [tuple(x) for x in got.collect()] == ranked(texts, items, 5)


def test_lexical_search_of_nothing(spark):
    none = docs(spark, []).limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), items).count() == 0
    index = lexical_search.build_index(docs(spark, ["a b c", "c"]))
    assert lexical_search.search(index, items.limit(0)).count() == 0
