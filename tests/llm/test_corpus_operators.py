"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import (chat, contamination, jobs, language, mixing, near_duplicates, quality, sharding, token_counts,
                           token_files, vector_search)

DOC = "doc_id long, text string, kept string, part int"  # the last two clash with names the operators use


def words(seed, n, stock="river stone amber cloud winter signal garden copper violet harbor".split()):
    r = random.Random(seed)
    return [r.choice(stock) + str(r.randrange(60)) for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", "  ", "one", "it's  a\n b <|endoftext|> c", "aaaaaaa é日本 😀\t\xa0 x", " ".join(words(1, 9000)),
            "same text here", "same text here"]


@pytest.fixture(scope="module")
def encoder():
    return token_files.TextEncoder(jobs.byte_vocabulary())


def test_token_files_round_trip(spark, odd_texts, encoder, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs(spark, odd_texts), path, jobs.byte_vocabulary(), end_id=2)
    start = 0
    for row in token_files.read_token_digests(spark, path).orderBy("doc_id").collect():
        ids = encoder.tokenizer.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, path, 4) == [encoder.tokenizer.encode(odd_texts[4]).ids + [2]]
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs(spark, []), empty, jobs.byte_vocabulary(), end_id=2)
    assert token_files.read_token_digests(spark, empty).count() == 0


def test_driver_keeps_no_tokenizer(spark, odd_texts, tmp_path):
    token_files.write_token_files(docs(spark, odd_texts), str(tmp_path / "tokens"), jobs.byte_vocabulary(), end_id=2)
    assert not token_files._encoders


def test_token_counts_equal_the_library(spark, odd_texts, encoder):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in
           token_counts.token_counts(docs(spark, odd_texts), jobs.byte_vocabulary(), 512).collect()}
    assert got == {i: (len((t or "").encode()), len(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(odd_texts)}


def test_near_duplicates_equal_brute_force(spark):
    texts, r = [None, "", "one two", "one two", "ONE two"], random.Random(3)
    for family in range(6):
        original = words(family, 150)
        texts.append(" ".join(original))
        for _ in range(12):
            copy = list(original)
            for _ in range(r.randrange(1, 7)):
                # Families of odd number draw from few words and places, so that copies share edits that the original lacks.
                at, word = (r.randrange(12) * 12, r.randrange(2)) if family % 2 else (r.randrange(len(copy)), r.random())
                copy[at] = f"new{word}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if x == b else x for x in root]
    got = near_duplicates.near_duplicate_groups(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [
        (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, root))]


def test_near_duplicates_of_page_versions(spark):
    # Versions of a page that are too different to be linked, each with edited copies; some copies lie between two versions.
    r, page, texts = random.Random(11), words(50, 160), []
    for version in range(3):
        base = [f"v{version}x{i}" if version and i % 40 < 2 * version else w for i, w in enumerate(page)]
        texts += [" ".join(f"e{r.randrange(40)}" if r.random() < 0.006 else w for w in base) for _ in range(3 + 30 * version)]
        texts += [" ".join(w if i < 80 else page[i] for i, w in enumerate(base))] * (version == 2)
    for percent in (70, 80, 85, 90):
        sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
        root = list(range(len(texts)))
        for i in range(len(texts)):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    a, b = sorted((root[i], root[j]))
                    root = [a if x == b else x for x in root]
        got = near_duplicates.near_duplicate_groups(docs(spark, texts), percent).orderBy("doc_id").collect()
        assert [x.component_id for x in got] == root, percent


def test_near_duplicates_link_through_a_row_without_id(spark):
    first = words(31, 150)
    between = [f"new{i}" if i in (20, 50) else w for i, w in enumerate(first)]
    last = [f"new{i}" if i in (80, 110) else w for i, w in enumerate(between)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in [(1, first), (None, between), (3, last)]], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(table).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(1, 1, True), (None, 1, False), (3, 1, False)}


def test_languages_on_held_out_texts(spark):
    stock = {"aa": "lumo tari venda soli maru".split(), "bb": "krzyt schorf wundt gristig plonk".split()}
    rows = [(i, " ".join(words(i, 40, stock[lang])), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    models = language.train_language_models(spark.createDataFrame(rows + [(900, None, "aa"), (901, "x", None)],
                                                                  "doc_id long, text string, lang string"))
    fresh = docs(spark, ["tari maru soli", "wundt plonk", None, "123 !?", ""])
    got = language.identify_languages(fresh, models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0xD500, 0xD700))) + "aạ京"])
def test_language_models_keep_every_ngram(spark, letters):
    r = random.Random(5)
    texts = ["".join(r.choices(letters, k=400)) for _ in range(300)]
    assert len(np.unique(language.character_grams(texts)[0])) == len({(" " * 3 + t)[i:i + 4] for t in texts for i in range(400)} | {"   "})
    models = language.train_language_models(
        spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string"), held_back=1 << 40)
    grams = np.unique(language.character_grams(texts)[0])
    assert np.array_equal(models.arrays["aa", language.ORDER, False][0], grams)


def test_language_is_learned_from_a_bounded_number_of_texts(spark):
    rows = [("lumo tari", "aa")] * 3000 + [("krzyt schorf", "bb")] * 30
    table = spark.createDataFrame(rows, "text string, lang string")
    models = language.train_language_models(table, held_back=1 << 40, per_language=100)
    assert models.languages == ["aa", "bb"]


def test_vector_search_equals_brute_force(spark):
    r = np.random.default_rng(5)
    x = (r.normal(size=(400, 24)) / 5).astype("float32").tolist()
    x[7] = x[3]
    rows = [(i, v) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 24), (902, [None] + x[0][1:])]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, block=64).orderBy("query_id", "rank").collect()
    m = np.floor(256 * np.array(x, "float64")).astype(int)
    want = []
    for q in range(0, 400, 50):
        scores = m @ m[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_vector_search_sends_no_repeated_queries_through_the_driver(spark):
    components = F.array(*[F.xxhash64("id", F.lit(i)) % 256 for i in range(8)]).alias("v")
    vectors, queries = (spark.range(n).select(F.col("id").alias("vec_id"), components) for n in (4000, 400))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")  # one copy of the queries fits, one for each slot does not
        found = vector_search.top_k(vectors, queries, 3)
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 1200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_mixture_meets_targets(spark):
    stock = {"aa": "lumo tari venda".split(), "bb": "krzy schorf wundt".split()}
    rows = [(i, " ".join(words(i, 50, stock["aa" if i % 4 else "bb"])), "aa" if i % 4 else "bb") for i in range(400)]
    rows += [(1000, None, None), (1001, "", "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = mixing.mixed_rates(table, table, {"aa": 0.5, "bb": 0.5}).collect()
    assert len(got) == len(rows)
    assert {r.tokens for r in got if r.doc_id and r.doc_id < 1000} == {50}
    totals = np.array([np.array(r.membership) * r.tokens * r.rate for r in got]).sum(0)
    assert abs(totals[0] / totals.sum() - 0.5) < 0.01
    assert min(r.copies for r in mixing.mixed_rates(table, table, {"aa": 0.5, "bb": 0.5}, least=1.0).collect()) >= 1


def test_equal_rows_are_mixed_each(spark):
    table = spark.createDataFrame([(1, "lumo tari lumo", "aa")] * 2 + [(2, "", "aa")] * 3 + [(None, "krzy", "bb")],
                                  "doc_id long, text string, domain string")
    got = mixing.mixed_rates(table, table, {"aa": 0.5, "bb": 0.5}).collect()
    assert sorted((str(r.doc_id), r.tokens) for r in got) == [("1", 3)] * 2 + [("2", 0)] * 3 + [("None", 1)]


def test_extra_copies_keep_all_columns(spark, tmp_path):
    stock = {"en": "lumo tari venda".split(), "fr": "krzy schorf wundt".split(), "de": "ploo naa".split(), "es": "quo vex".split()}
    rows = [(None if i == 1 else i, " ".join(words(i, 40, stock[lang])), lang, f"c{i}", i)
            for i, lang in enumerate(["en", "fr", "de", "es", "en", "de", "en", "de"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies string, row_text long")
    mixed = corpus_pipeline.mix_languages(spark, table, str(tmp_path)).collect()
    assert {tuple(r) for r in mixed} == set(rows) and len(mixed) > 1.2 * len(rows)
    assert sum(r.doc_id is None for r in mixed) > 1


def test_word_model_counts_every_text_once(spark):
    numbered = spark.range(30_000).select(F.concat(F.lit("lumo "), "id").alias("text"), F.lit("aa").alias("domain"))
    repeated = spark.range(25_000).select(F.lit("tari").alias("text"), F.lit("aa").alias("domain"))
    got = mixing.fit_domains(numbered.union(repeated), ["aa", "bb"]).collect()
    total = 30_001 + mixing.BUCKETS
    assert sorted(r.weights[0] for r in got) == pytest.approx([np.log(2 / total), np.log(30_001 / total)])


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.claim_slots(names), sharding.claim_slots(names[:-1])
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * len(before)


def test_sharding_keeps_rows(spark):
    placed = sharding.assign_shards(docs(spark, ["a", None, "a"]).withColumn("shard", F.lit(1)), F.col("doc_id"), ["x", "y"])
    assert placed.count() == 3 and set(r.shard for r in placed.collect()) <= {"x", "y"}


def test_chat_trees_and_reading_back(spark):
    # Made-up turns; some look like the template's own control strings.
    rows = [(1, 1, None, "user", "hi ### Assistant: </turn>", 0.0), (1, 2, 1, "assistant", "low", 0.1),
            (1, 3, 1, "assistant", "a\\b ####\n</turn>\n", 0.9), (1, 4, 3, "Tool: x", None, None), (2, 1, 5, None, "", None)]
    tree = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = (chat.format_trees(tree, branches=1).withColumn("turns", chat.parse_turns(F.col("formatted")))
           .withColumn("loss", chat.masked_text(F.col("formatted"), F.col("loss_spans"))).orderBy("tree_id").collect())
    assert [tuple(t) for t in got[0].turns] == [("user", rows[0][4]), ("assistant", rows[2][4]), ("Tool: x", "")]
    assert got[0].loss == rows[2][4]
    assert [tuple(t) for t in got[1].turns] == [("", "")]
    assert chat.format_trees(tree, branches=2).count() == 3


def test_quality_separates_grades(spark):
    rows = [(i, " ".join(words(i, 30) + (["vile"] * (g == 0)) + (["$$$"] * (g == 1))), g) for i, g in enumerate([0, 1, 2] * 500)]
    table = spark.createDataFrame(rows + [(9999, None, None)], "doc_id long, text string, grade int")
    model = quality.train_quality(table.where("doc_id % 2 = 0"), table.select("doc_id", "grade"))
    got = quality.grade_documents(table, model, wanted=2).join(table, "doc_id").where("doc_id % 2 = 1 and grade is not null").collect()
    assert np.mean([r.kept == (r.grade == 2) for r in got]) > 0.95
    assert quality.train_quality(table, table.select("doc_id", "grade").limit(0)) is None
    assert quality.grade_documents(table, None, wanted=2).where("kept").count() == table.count()


def test_contamination_finds_exact_windows(spark):
    item = words(77, 20)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Rare-Word"), (3, None), (4, "...")], "item_id long, text string")
    texts = [" ".join(words(5, 30) + item[2:18]).upper(), " ".join(item[:12]), "a rare word, again rare word", None, "", "É"]
    got = contamination.benchmark_overlap(docs(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got] == [
        (46, 16, ["1"], True), (12, 0, [], False), (6, 4, ["2"], True), (0, 0, [], False), (0, 0, [], False), (1, 0, [], False)]


def test_stages_judge_rows_with_missing_or_shared_ids(spark, tmp_path):
    one, other, item = (" ".join(words(seed, 40)) for seed in (21, 22, 23))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, rows):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted((tuple(r) for r in stage(spark, table, str(tmp_path)).collect()), key=str)

    assert left(corpus_pipeline.drop_contaminated, [(None, item), (None, one), (5, item), (5, other)]) == sorted(
        [(None, one), (5, other)], key=str)
    assert left(corpus_pipeline.keep_one_of_each, [(3, one), (5, one), (5, other), (None, one), (None, item), (None, item)]) == sorted(
        [(3, one), (5, other), (None, item)], key=str)
