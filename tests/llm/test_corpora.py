"""Operators over a whole collection: near copies, packing, shards, archives, language model, resampling."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import class_model, common, near_duplicates, packing, resampling, sharding, warc
from lakeshore.llm.common import connected, number_rows, stored
from tests.test_plans import plan_of

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def brute_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return {i: min(rows[k][0] for k in range(len(rows)) if root[k] == root[n]) for n, (i, _) in enumerate(rows)}


@pytest.mark.parametrize("task_shingles", [1_000_000, 700, 90])
def test_groups_match_all_pairs(spark, task_shingles):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        # Copies of copies: chains whose ends are too far apart to be linked directly.
        words = rows[rng.integers(len(rows))][1].split() if i > 5 and rng.random() < 0.8 else \
            [f"w{n}" for n in rng.integers(0, 500, 70)]
        words[rng.integers(len(words))] = f"new{i}"
        rows.append((1000 - i, " ".join(words)))
    found = near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=85,
                                  task_shingles=task_shingles).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(rows, 3, 85)


def test_near_copies_of_odd_rows(odd, none):
    found = near_duplicates.group(odd)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in odd.collect())
    assert all(r.component_id == r.doc_id for r in found.collect())
    # One row is there twice.
    assert near_duplicates.keep_one(odd).count() == odd.count() - 1
    assert near_duplicates.group(none).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(2, words[0]), (2, words[0]), (None, words[0]), (3, words[0] + " end"), (None, words[1]),
            (None, words[1] + " end"), (None, words[2]), (2, words[2]), (2, "")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:1]) for r in kept) == [(0, "b"), (2, ""), (2, "a"), (2, "c")]


def test_only_bands_of_several_nodes_are_shuffled_with_them(spark):
    own = [(i, [i * 7919 * 10 ** 9 + j for j in range(3)] + [-5 - i // 2]) for i in range(1000)]
    nodes = spark.createDataFrame([*own, (1000, None), (1001, [])], "node long, bands array<long>")
    rows = nodes.select("node", near_duplicates.shared_bands(nodes)("bands").alias("kept")).collect()
    kept = {r.node: r.kept for r in rows}
    assert all(-5 - i // 2 in kept[i] and set(kept[i]) <= set(bands) for i, bands in own)
    assert sum(len(kept[i]) - 1 for i, _ in own) < 300
    assert not kept[1000] and not kept[1001]


def test_texts_are_shuffled_twice(spark, monkeypatch):
    links, confirmed = [], near_duplicates.confirmed_links
    monkeypatch.setattr(near_duplicates, "confirmed_links", lambda *args: links.append(confirmed(*args)) or links[0])
    words = [f"w{i}" for i in range(60)]
    # Repeated rows, an exact copy, a text that differs in case alone, and near copies, one without an id.
    rows = [(i, " ".join(words)) for i in (4, 4, 3)] + [(2, " ".join(words).upper()), (5, " ".join(words[1:])), (None, " ".join(words[:-1]))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        plan = plan_of(links[0])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == 6 and {r.component_id for r in found} == {2}
    # Once to be joined with the groups of candidates, and once to be compared in them.
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\b(?:text|first)#", plan)) == 2


def test_connected_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected(links.filter("a != 20")).collect()} == {0, 21}


def test_connected_groups_are_looked_at_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(common, "stored", lambda df, name: written.append(name) or stored(df, name))
    stars = spark.createDataFrame([(3, 1), (1, 4), (3, 1), (9, 2), (5, 5), (None, 1)], "a long, b long")
    assert sorted(connected(stars).collect()) == [(3, 1), (4, 1), (9, 2)]
    assert written == ["links", "least"]


def test_rows_are_numbered_next_to_all_other_columns(odd):
    numbered = number_rows(odd, "lang", ["doc_id", "text"], "slot", rows_per_bucket=1)
    assert numbered.columns == [*odd.columns, "slot"]
    assert sorted(r.slot for r in numbered.collect()) == list(range(odd.count()))
    assert numbered.drop("slot").exceptAll(odd).count() == 0


def check_packing(rows, size):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_packed_ids_are_those_of_the_tokenizer(spark, odd, none):
    from tokenizers import Tokenizer
    rows = packing.pack(odd, TOKENIZER, 64).collect()
    check_packing(rows, 64)
    plain = Tokenizer.from_file(TOKENIZER)
    for doc in odd.filter("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        ids = np.array(plain.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc.doc_id})
        assert pieces == [(i, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes()))
                          for i, s in enumerate(range(0, len(ids), 64))]
    assert packing.pack(none, TOKENIZER).count() == 0


def test_tokenizer_forgets_words_before_they_fill_the_memory():
    tokens = packing.TokenBytes(TOKENIZER)
    texts = [" ".join(f"n{i}" for i in range(start, start + 100_000)) for start in (0, 100_000, 200_000)]
    first = [tokens.encode(t) for t in texts]
    assert len(tokens) <= 250_000
    assert tokens.encode(texts[0]) == first[0]


def test_texts_reach_workers_in_small_batches(spark):
    @F.arrow_udf("int")
    def rows_at_once(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    rows = stored(spark.range(5000).coalesce(1).select(rows_at_once(F.col("id").cast("string")).alias("n")), "batches")
    assert rows.agg(F.max("n"), F.count("n")).first() == (1000, 5000)
    assert spark.conf.get(name) == before


def test_words_of_any_latin_letter_have_the_ids_of_the_tokenizer():
    tokens = packing.TokenBytes(TOKENIZER)
    words = ["nº", "mª", "µm,", "Nº."] + [w for c in map(chr, range(0x100)) if c.isalpha() for w in (c, f"n{c}", f"{c}m")]
    assert tokens.plain
    assert [tokens.encode(w) for w in words] == tokens.whole(words)


@pytest.mark.parametrize("size", [64, 2048])
def test_plan_places_all_in_few_sequences(size):
    rng = np.random.default_rng(4)
    lengths = np.clip(rng.lognormal(np.log(size) - 1.2, 0.9, 5000).astype(int), 1, size)
    counts = Counter(lengths.tolist())
    plan = packing.Plan(counts, size)
    placed = Counter()
    for length, _, n, _, _, _ in plan.rows:
        placed[length] += n
    assert placed == counts
    assert plan.used() <= 1.02 * lengths.sum() / size + 1


def test_shards_are_even_and_numbered(spark, none):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", (i * 37) % 1000 + 1) for i in range(5000)] + [(None, None, 5)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = sharding.number_in_shards(sharding.assign(docs, ["source", "size"], "size", 7, ["doc_id"]), ["doc_id"])
    shards = found.groupBy("shard").agg(F.sum("size").alias("size"), F.collect_list("slot").alias("slots")).collect()
    assert len(shards) == 7 and sum(len(s.slots) for s in shards) == len(rows)
    assert all(sorted(s.slots) == list(range(len(s.slots))) for s in shards)
    assert max(s["size"] for s in shards) - min(s["size"] for s in shards) <= 2000
    empty = none.withColumn("size", F.lit(1))
    assert sharding.assign(empty, ["lang"], "size", 4, ["doc_id"]).count() == 0


def test_thousands_of_shards_are_filled_evenly(spark):
    # A third of the rows agree on both columns.
    docs = spark.range(48_000).selectExpr("id doc_id", "if(id % 3 = 0, 0, id % 7) kind", "if(id % 3 = 0, 0, id % 1009) len", "5L size")
    found = sharding.assign(docs, ["kind", "len"], "size", 2000, ["doc_id"]).groupBy("shard").count().collect()
    assert {r.shard for r in found} == set(range(2000)) and {r["count"] for r in found} == {24}


def test_archives_return_what_was_written(spark, scratch):
    # Payloads that hold gzip's first bytes and WARC's own text, made up to mislead the reader.
    tricky = "WARC/1.1\r\n\r\n\x1f\x08 " + "".join(map(chr, range(32, 900)))
    pages = [(1, "http://a/ b\n", "x" * 2000), (2, None, "x" * 2000), (3, "u", "x" * 2000), (4, "u", None),
             (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, "u", "x" * 2000), (8, "u", tricky), (8, "u", tricky)]
    pages += [(100 + i, "u", f"{i} " + hashlib.sha256(str(i).encode()).hexdigest() * 30) for i in range(200)]
    archives = warc.write(warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")),
                          f"file://{scratch}/warc")
    for split in (997, 1 << 24):
        found = warc.read(archives, split).collect()
        assert Counter(r.page_id for r in found) == Counter(p[0] for p in pages)
        text = {p[0]: p[2] or "" for p in pages}
        assert all(r.payload == text[r.page_id] for r in found if r.record_type == "response")
        assert all((r.payload_bytes, r.payload_digest) == (len(text[r.page_id].encode()),
                   hashlib.sha1(text[r.page_id].encode()).hexdigest()) for r in found)
        assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {1: 3, 2: 3, None: 3}


def test_class_model_beats_word_counts_on_new_text(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    model = class_model.train(docs.filter("doc_id % 7 != 2"), frequent=500, single=200)
    found = class_model.score(docs.union(odd.select("doc_id", "text")), model).collect()
    counts = Counter(w for d in docs.filter("doc_id % 7 != 2").collect() for w in class_model.tokens(d.text))
    total = sum(counts.values())
    texts = {d.doc_id: d.text for d in docs.collect()}
    base = {i: sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in class_model.tokens(t))
            for i, t in texts.items()}
    main = [r for r in found if r.doc_id is not None and r.doc_id > 10]
    assert all(r.lm.base_score == pytest.approx(base[r.doc_id]) and r.lm.train_tokens == total for r in main)
    new = [r.lm for r in main if r.doc_id % 7 == 2]
    assert sum(s.score for s in new) > sum(s.base_score for s in new)


def test_class_probabilities_sum_to_one_at_most(spark):
    docs = spark.createDataFrame([("a b a c",), ("b a",), (None,)], "text string")
    model = class_model.train(docs, classes=4, single=3)
    counts = {r.word: r.n for r in model.counts.collect()}
    for before in range(4):
        total = sum((n + 1) * 10 ** model.steps[before, model.classes[model.units.of(w)]] for w, n in counts.items())
        assert total < 1


def likelihood(pairs, k, classes):
    """Log likelihood of class bigrams, but for the words' own counts, which no class changes."""
    member = np.eye(classes)[k]
    table = member.T @ pairs @ member
    logs = [(x * np.log(np.maximum(x, 1))).sum() for x in (table, table.sum(0), table.sum(1))]
    return logs[0] - logs[1] - logs[2]


def test_texts_are_coded_in_small_parts(spark):
    texts = spark.createDataFrame([("a b " * 5000,)] * 200, "text string").coalesce(1)
    coded = class_model.code_texts(texts, "text", class_model.Units(["a", "b"], 2))
    sizes = coded.agg(F.max(F.length("data")), F.sum(F.length("data"))).first()
    assert sizes[0] < 3 << 20 and sizes[1] == 4 * 200 * 10_001


def test_company_is_that_of_a_plain_count(spark):
    texts = [[3, 1, 3, 0], [2000, 0], [0], [1, 2000, 1, 0]]
    k, classes = np.arange(2001) % 4, 4
    rows = [(bytearray(np.array(sum(part, []), np.int32).tobytes()),) for part in (texts[:2], texts[2:])]
    company = class_model.count_company(spark.createDataFrame(rows, "data binary"), k, classes)
    found = {r.block: np.frombuffer(r.data, np.int64).reshape(-1, 2, classes) for r in company.collect()}
    expected = {b: np.zeros((class_model.BLOCK, 2, classes), np.int64) for b in (0, 1)}
    for text in texts:
        for before, unit, after in zip([0, *text], text, [*text[1:], None]):
            expected[unit // class_model.BLOCK][unit % class_model.BLOCK, 0, k[before]] += 1
            if after is not None:
                expected[unit // class_model.BLOCK][unit % class_model.BLOCK, 1, k[after]] += 1
    for part in (texts[:2], texts[2:]):
        # After an end comes the next text of the same row, after the last one the first.
        for text in [*part[1:], part[0]]:
            expected[0][0, 1, k[text[0]]] += 1
    assert found.keys() == expected.keys() and all((found[b] == expected[b]).all() for b in found)


def test_few_words_leave_no_large_rows(spark, monkeypatch):
    """A table of all classes around a block of words takes 1 MB, even if almost all of it is empty."""
    kept = []
    monkeypatch.setattr(class_model, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    class_model.train(spark.createDataFrame([("a b a c",), ("b a",)], "text string"))
    assert max(df.agg(F.max(F.length("data"))).first()[0] for df in kept if "data" in df.columns) < 1000


def test_large_rows_travel_in_light_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    rows = spark.range(0, 24, 1, 1).selectExpr("cast(repeat('x', 700000) as binary) as data")
    with class_model.light_batches(spark):
        assert max(r.n for r in rows.mapInArrow(sizes, "n long").collect()) < 8
    assert [r.n for r in rows.mapInArrow(sizes, "n long").collect()] == [24]


def test_company_sent_in_many_rows_is_the_same(spark, monkeypatch):
    units = np.random.default_rng(3).integers(0, 50, 400, np.int32)
    coded = spark.createDataFrame([(bytearray(units.tobytes()),)], "data binary")
    whole = class_model.count_company(coded, np.arange(50) % 8, 8).collect()
    monkeypatch.setattr(class_model, "PLACES", 7)
    assert class_model.count_company(coded, np.arange(50) % 8, 8).collect() == whole


def test_exchange_ends_where_no_single_move_helps():
    rng = np.random.default_rng(7)
    pairs = rng.poisson(rng.choice([0.2, 9], (12, 12))).astype(float)
    k = class_model.exchange(pairs, 3, rounds=100)
    best = likelihood(pairs, k, 3)
    assert best > likelihood(pairs, np.arange(12) % 3, 3)
    for u in range(12):
        for c in range(3):
            assert likelihood(pairs, np.where(np.arange(12) == u, c, k), 3) <= best + 1e-6


def test_resampling_prefers_the_target(spark, odd, none):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(f"{'good' if i % 2 else 'bad'}{n}" for n in rng.integers(0, 30, 40))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(resampling.weigh(docs, docs.filter("doc_id % 2 = 1 and doc_id < 100")), 0.5, ["doc_id"])
    assert {r.doc_id % 2 for r in found.filter("kept").collect()} == {1} and found.filter("kept").count() == 150
    assert resampling.resample(resampling.weigh(odd, none), 1.0, ["doc_id"]).count() == odd.count()
    assert resampling.resample(resampling.weigh(none, none), 0.5, ["doc_id"]).count() == 0


def test_sampling_follows_the_weights(spark):
    # With weights 3 and 1 and one draw for many seeds, the first row is drawn three times of four.
    rows = spark.createDataFrame([(1, float(np.log(3))), (2, 0.0)], "doc_id long, log_weight double")
    noisy = [[w - np.log(-np.log((u % 2 ** 52 + 0.5) / 2 ** 52)) for w, u in zip((np.log(3), 0), us)]
             for us in spark.range(4000).selectExpr("xxhash64(cast(id as int), 1L)", "xxhash64(cast(id as int), 2L)")
             .collect()]
    assert np.mean([a > b for a, b in noisy]) == pytest.approx(0.75, abs=0.03)
    assert resampling.resample(rows, 0.5, ["doc_id"]).filter("kept").count() == 1


def test_score_is_that_of_the_class_steps(spark, odd):
    """Every token's probability worked out one by one from the fitted classes and counts."""
    texts = spark.createDataFrame([("the cat sat on the mat",), ("THE dog sat \n on a cat",), ("",), (None,), ("the the",)], "text string")
    model = class_model.train(texts, classes=3, single=4, frequent=6)
    counts = {r.word: r.n for r in model.counts.collect()}
    rows = texts.union(odd.select("text")).withColumn("said", F.col("text"))
    for row in class_model.score(rows, model).collect():
        path = [class_model.END, *class_model.tokens(row.said)]
        kinds = [model.classes[model.units.of(w)] for w in path]
        total = sum(model.steps[a, b] + np.log10(counts.get(w, 0) + 1) for a, b, w in zip(kinds, kinds[1:], path[1:]))
        assert row.lm.score == pytest.approx(total) and row.lm.n_tokens == len(path) - 1
        assert row.lm.n_known == sum(w in counts for w in path[1:])


def test_rounds_of_moves_give_each_word_the_class_of_its_company(spark):
    """Two kinds of made-up words take turns; endings do not tell them apart."""
    rng = np.random.default_rng(4)
    one, two = [f"a{i}x" for i in range(40)], [f"b{i}x" for i in range(40)]
    rows = [(" ".join(w for _ in range(20) for w in (rng.choice(one), rng.choice(two))),) for _ in range(200)]
    model = class_model.train(spark.createDataFrame(rows, "text string"), classes=4, single=10)
    kinds = [{int(model.classes[model.units.of(w)]) for w in words} for words in (one, two)]
    assert not kinds[0] & kinds[1]
