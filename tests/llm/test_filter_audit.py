"""The filter audit against a plain simulation of every order."""

import re
from collections import Counter
from itertools import permutations

from orderlens.llm.filter_audit import filter_interactions, shapley_weights

FIELDS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def simulate(docs, labels):
    """All counts by applying the filters one after another to lists of documents."""
    failed = {}
    for i, (doc, source, text) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        capitals = len(re.findall("[A-Z]", text or ""))
        copy = any(other < doc and (t or "") == (text or "") for other, _, t in docs if doc is not None and other is not None)
        rules = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text or ""), re.search("[#$%&*|]", text or ""), copy]
        failed[i] = {name for name, rule in zip("ABCDE", rules) if rule}
    found = {}
    for part in {source or "" for _, source, _ in docs}:
        shapley, mine = Counter(), [i for i, d in enumerate(docs) if (d[1] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(gone)
                fails = sum(name in failed[i] for i in mine)
                marks = [labels.get(docs[i][0], (0, 0)) for i in gone]
                found[part, "".join(order), step] = [
                    len(left), len(gone), fails - len(gone), sum(failed[i] == {name} for i in mine),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks), name,
                ]
        for key in found:
            if key[0] == part:
                found[key][-1] = shapley[found[key][-1]]
    return found


def store(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, source string, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_audit_matches_a_simulation_of_all_orders(spark, scratch_dir):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", "short", "SHORT # one", long, long, long + " #", " ".join(["same"] * 300), long.upper(), long, "É" * 300, "short", "\t\n"]
    docs = [(i, [None, "", "a", "b"][i * 7 % 4], text) for i, text in enumerate(texts * 3)]
    docs += [(4, "b", long), (4, "b", long), (None, "a", long), (None, "a", None)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 39, 2)}
    store(spark, scratch_dir, docs, labels)
    rows = filter_interactions(spark, scratch_dir).collect()
    assert len(rows) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): [r[f] for f in FIELDS] for r in rows} == simulate(docs, labels)


def test_audit_of_no_documents_has_no_rows(spark, scratch_dir):
    store(spark, scratch_dir, [], {})
    assert filter_interactions(spark, scratch_dir).count() == 0


def test_shapley_weights_are_those_of_averaged_orders():
    for n in (2, 3, 5):
        direct = [[0] * (1 << n) for _ in range(n)]
        for order in permutations(range(n)):
            before = 0
            for i in order:
                direct[i][before | 1 << i] += 1
                direct[i][before] -= 1
                before |= 1 << i
        assert [row[1:] for row in shapley_weights(n)] == [row[1:] for row in direct]
