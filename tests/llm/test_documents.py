"""Near-duplicates, language, mixing and packing of documents."""

import random
import re
from collections import Counter
from glob import glob
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import minhash
from orderlens.llm.components import connected_components
from orderlens.llm.language import UNKNOWN, classifier, document_languages, train
from orderlens.llm.minhash import near_duplicates
from orderlens.llm.mixing import mix, mixed_documents, source_mix, split_quotas, targets
from orderlens.llm.packing import best_fit, bin_cost, pack, pack_block, pack_texts
from orderlens.llm.shingles import shingle_sets, word_hashes
from orderlens.llm.tokens import WordEncoder, tokenizer_text

DOCS = "doc_id long, text string, lang string, source string"


def words(start, n):
    return [f"w{i}" for i in range(start, start + n)]


def brute_force(texts):
    """Components by comparing all shingle sets with each other."""
    sets = {}
    for doc, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {doc: doc for doc in texts}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {doc: (len(sets[doc]), top(doc)) for doc in texts}


def test_near_duplicates_match_brute_force(spark):
    base = words(0, 60)
    texts = {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one  TWO", 6: "one two three", 7: "É one", 8: "é one"}
    texts |= {10 + i: " ".join(base[:i * 6] + ["x"] + base[i * 6 + 1 :]) for i in range(10)}
    texts |= {30: " ".join(base), 31: " ".join(base).upper(), 32: " ".join(words(1000, 4000)), 33: " ".join(words(1000, 3990)), 34: " ".join(base[:30])}
    texts |= {50 + i: " ".join(words(i * 2 + 5000, 40)) for i in range(12)}  # a chain: each is close to the next only
    rows = [(doc, text, "n", 7) for doc, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_shingles int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute_force(texts)


def test_copies_around_the_threshold_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 8)
    monkeypatch.setattr(minhash, "COLUMNS", 64)
    compared, in_blocks = [], minhash._links_in_blocks
    monkeypatch.setattr(minhash, "_links_in_blocks", lambda *a: compared.append(1) or in_blocks(*a))
    draw, texts = random.Random(5), {}
    for doc in range(150):
        text = words(0, 80)
        for place in draw.sample(range(80), draw.choice([1, 2, 3])):
            text[place] = f"x{draw.randrange(3)}"
        texts[doc] = " ".join(text)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = brute_force(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert compared and len({component for _, component in expected.values()}) > 1


def test_shared_shingles_match_set_intersections(monkeypatch):
    monkeypatch.setattr(minhash, "COLUMNS", 3)
    sets = [[1, 5, 9, -4], [5], [-4, 1, 7, 9, 20], [], [30]]
    flat, sizes = np.array(sum(sets, []), np.int64), np.array([len(s) for s in sets])
    found = minhash.shared_shingles(flat, sizes, np.arange(3), np.arange(3, 5))
    assert found.tolist() == [[0, 0], [0, 0], [0, 0]]
    found = minhash.shared_shingles(flat, sizes, np.array([0, 1]), np.array([2, 3, 4]))
    assert found.tolist() == [[len(set(sets[a]) & set(sets[b])) for b in (2, 3, 4)] for a in (0, 1)]


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True)]


def test_original_connects_copies_that_are_far_from_each_other(spark):
    base = words(0, 104)
    copies = {i: " ".join([*base[: 10 * i], "new", *base[10 * i + 1 :]][: 104]) for i in range(1, 10)}
    copies |= {20 + i: " ".join([*copies[i].split()[:50], "other", "text", *copies[i].split()[52:]]) for i in (1, 2, 8, 9)}
    docs = spark.createDataFrame([(99, " ".join(base)), *copies.items()], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute_force({99: " ".join(base), **copies})


def test_words_hash_alike_wherever_they_stand():
    hashes, starts = word_hashes(b" abc x\tabc\x0b\x0cabc" + b" " * 300_000 + b"abc " + b"y" * 300_000)
    assert len(hashes) == 6 and len(set(hashes.tolist())) == 3
    assert starts[:4].tolist() == [1, 5, 7, 12]
    sets, bounds = shingle_sets([b"a b", None, b"a b c d e f", b"A B"])
    assert bounds.tolist() == [0, 1, 1, 3, 4] and sets[0] == sets[3]


def test_components_of_a_long_chain(spark):
    links = spark.range(0, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 100), (102, 101), (101, 102)], "a long, b long"))
    found = {r.node: r.component_id for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {101: 101, 102: 101}


def test_language_of_odd_texts(spark):
    rows = [(i, text, lang, None) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)] * 5)]
    model = train(spark.createDataFrame(rows, DOCS))
    asked = spark.createDataFrame([("und der Hund " * 60_000,), ("THE DOG",), ("123 !?",), ("",), (None,)], "text string")
    found = [tuple(r.found) for r in asked.select(classifier(spark, model)("text").alias("found")).collect()]
    assert [f[0] for f in found] == ["de", "en", UNKNOWN, UNKNOWN, UNKNOWN]
    assert all(0 <= f[1] <= 1 for f in found) and found[2][1] == 0
    nothing = train(spark.createDataFrame([], DOCS))
    assert asked.select(classifier(spark, nothing)("text").alias("found")).first().found.lang_pred == UNKNOWN


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = [r for r in document_languages(spark, small_dir).collect() if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.95 * len(found) > 0


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "the cat", None, "s"), (2, "12 !?", None, "s"), (3, None, None, "s"), (4, "äé", None, "s")], DOCS)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_targets_share_what_full_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90), ("c", None)], "source string, size long")
    found = {r.source: r.target for r in targets(sizes).collect()}
    # 450 words by weights 5, 2, 1, 5; a (at most 20) and null (180) and b (200) fill up in turn.
    assert found == pytest.approx({"a": 20, None: 180, "b": 500 / 3, "c": 250 / 3})


def test_quotas_split_exactly(spark):
    quotas = spark.createDataFrame([(1, 5000), (2, 301), (3, 1), (4, 0)], "number int, blocks long")
    rows = split_quotas(quotas, 3, seed=4).collect()
    by_source, by_shard = Counter(), Counter()
    for r in rows:
        by_source[r.number] += r.blocks
        by_shard[r.shard] += r.blocks
    assert by_source == {1: 5000, 2: 301, 3: 1}
    assert len(by_shard) == 8 and max(by_shard.values()) - min(by_shard.values()) <= 1
    assert all(15 < r.blocks < 65 for r in rows if r.number == 2)


def test_mix_takes_targets_and_repeats(spark, small_dir, monkeypatch):
    monkeypatch.setattr("orderlens.llm.mixing.SHARD_WORDS", 5_000)
    found = source_mix(spark, small_dir).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert len(by_source) == 20 and (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert found.sort_values("doc_id").equals(source_mix(spark, small_dir).toPandas().sort_values("doc_id").set_index(found.sort_values("doc_id").index))


def test_mix_of_odd_rows(spark):
    sizes = spark.createDataFrame([(1, "a", 0), (2, None, 3), (None, "a", 5)], "doc_id long, source string, size long")
    _, pieces = mix(sizes)
    assert {(r.doc_id, r.first_word) for r in pieces.collect()} == {(2, 0)}
    assert mix(sizes.limit(0))[1].count() == 0
    docs = spark.createDataFrame([(1, "a b c d", "en", "s"), (2, None, "en", "s")], DOCS)
    assert sorted(r.text for r in mixed_documents(docs).collect()) == ["a b", "a b c d"]


def test_best_fit_fills_the_tightest_bin():
    chosen, filled = best_fit([6, 5, 4, 3, 2], {n: 10 for n in range(1, 7)})
    assert chosen == [0, 1, 0, 1, 1] and filled == [10, 10]


def test_packing_shrinks_bins_and_keeps_every_word(spark):
    chosen, filled, lengths = pack_block([700, 500, 300, 10], (512, 1024))
    assert sum(filled) == 1510 and all(n <= size for n, size in zip(filled, lengths))
    rows = pack(spark.createDataFrame([(1, 20_000), (2, 100), (3, 0), (4, None), (2, 100), (None, 7)], "doc_id long, length int")).collect()
    assert sum(r.tokens for r in rows) == 20_207
    assert sorted((r.start, r.tokens) for r in rows if r.doc_id == 1) == [(0, 8192), (8192, 8192), (16384, 3616)]
    assert [r.sample for r in rows if r.doc_id in (3, 4)] == [None, None]
    for sample in {(r.sample, r.sample_length) for r in rows if r.sample is not None}:
        own = sorted((r.place, r.tokens) for r in rows if r.sample == sample[0])
        assert [place for place, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= sample[1]


def test_mixed_documents_are_stored_as_shuffled_shards(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr("orderlens.llm.mixing.SHARD_WORDS", 5_000)
    docs = spark.createDataFrame([(doc, " ".join(words(0, 300)), "en", "ab"[doc % 2]) for doc in range(60)], DOCS)
    pieces = mix(docs.select("doc_id", "source", F.lit(300).cast("long").alias("size")))[1].collect()
    assert len({r.shard for r in pieces}) > 1
    expected = [(r.doc_id, r.first_word) for r in sorted(pieces, key=lambda r: (r.shard, r.position))]
    mixed_documents(docs).write.parquet(f"{scratch_dir}/mixed")
    files = sorted(glob(f"{scratch_dir}/mixed/part-*"))
    stored = [(r["doc_id"], r["first_word"]) for file in files for r in pq.read_table(file, columns=["doc_id", "first_word"]).to_pylist()]
    assert stored == expected


def test_samples_hold_the_words_of_documents_that_the_mix_cuts(spark, monkeypatch):
    monkeypatch.setattr("orderlens.llm.mixing.SHARD_WORDS", 2_000)
    texts = {doc: words(doc * 100_000, 700) for doc in range(12)} | {12: words(12 * 100_000, 20_000)}
    docs = spark.createDataFrame([(doc, "\n".join(text), "en", "s") for doc, text in texts.items()], DOCS)
    mixed = mixed_documents(docs).checkpoint()
    assert mixed.where("first_word > 0").count() > 0
    rows = corpus_pipeline.packed_samples(spark, mixed, "").collect()
    assert all(r.text.split() == texts[r.doc_id][r.start : r.start + r.words] for r in rows)
    taken = Counter(word for r in rows for word in r.text.split())
    assert set(taken) == {word for text in texts.values() for word in text} and set(taken.values()) <= {1, 2}


def test_packed_texts_fit_their_samples_once_encoded(spark):
    tokenizer = tokenizer_text()
    long = "\n ".join(words(0, 30_000))
    odd = "Ab. " * 3000 + "xé1" * 20_000 + " end, " + "<|endoftext|>"
    docs = spark.createDataFrame([(1, " " + long, 0), (2, odd, 5), (3, "", 0), (4, None, 0), (5, "a b", None)], "doc_id long, text string, first_word long")
    rows = sorted(pack_texts(docs, tokenizer).collect(), key=lambda r: (r.doc_id, r.start or 0))
    texts = {doc: [r for r in rows if r.doc_id == doc] for doc in range(1, 6)}
    assert "".join(r.text for r in texts[1]) == " " + long and sum(r.words for r in texts[1]) == 30_000
    assert sorted("".join(r.text for r in texts[2])) == sorted(odd) and sum(r.words for r in texts[2]) == 3003
    assert [(r.text, r.tokens, r.sample) for r in texts[3] + texts[4]] == [("", 0, None), (None, 0, None)]
    encoder = WordEncoder(tokenizer).library
    filled = Counter()
    for r in rows:
        if r.sample is not None:
            assert r.tokens == len(encoder.encode(r.text, add_special_tokens=False).ids) + 1
            filled[r.sample, r.sample_length] += r.tokens
    assert all(n <= length for (_, length), n in filled.items()) and len(filled) > 10


def test_packing_costs_little_more_than_the_best_packing():
    draw = random.Random(5)
    lengths = (8, 16, 32)

    def cheapest(sizes, bins=()):
        if not sizes:
            return sum(bin_cost(next(n for n in lengths if n >= size)) for size in bins)
        options = [cheapest(sizes[1:], (*bins[:i], size + sizes[0], *bins[i + 1 :])) for i, size in enumerate(bins) if size + sizes[0] <= lengths[-1]]
        return min([*options, cheapest(sizes[1:], (*bins, sizes[0]))])

    found = best = 0
    for _ in range(25):
        sizes = sorted((draw.randint(1, 30) for _ in range(6)), reverse=True)
        cost = sum(map(bin_cost, pack_block(sizes, lengths)[2]))
        assert cost >= cheapest(sizes) - 1e-9
        found, best = found + cost, best + cheapest(sizes)
    assert found < 1.1 * best


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    a, b, c = (" ".join(words(start, 40)) for start in (0, 1000, 2000))
    rows = [(3, a), (5, a), (5, b), (7, c), (7, c), (None, "x y")]
    docs = spark.createDataFrame([(doc, text, "en", "s") for doc, text in rows], DOCS)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 4 and {text for _, text in found} == {a, b, c, "x y"} and {(5, b), (7, c), (None, "x y")} <= set(found)
    mixed = corpus_pipeline.weighted_mixture(spark, docs.where("doc_id in (5, 7)"), "").collect()
    taken = Counter(word for r in mixed for word in r.text.split())
    assert set(taken) == set(words(0, 40) + words(1000, 40) + words(2000, 40)) and sum(taken.values()) == 180
    assert {r.doc_id for r in mixed if r.text in (a, b)} == {5}


def test_pipeline_keeps_columns_of_any_name(spark):
    names = ["row_id", "own_id", "_found", "found", "others", "first_word", "_shard", "a.b"]
    rows = [(n, " ".join(words(100 * n, 20)), "en", "s", *[f"{name}-{n}" for name in names]) for n in range(5)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, docs, "")
        assert found.columns[:4] == docs.columns[:4] and set(found.columns) == set(docs.columns)
        assert {(r.doc_id, r.row_id, r["a.b"], r["others"]) for r in found.collect()} == {(n, f"row_id-{n}", f"a.b-{n}", f"others-{n}") for n in range(5)}


def test_bands_of_a_pair_at_the_threshold():
    assert (1 - (minhash.THRESHOLD_PERCENT / 100) ** minhash.ROWS) ** minhash.BANDS < 1e-4
