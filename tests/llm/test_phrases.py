"""Collocations against counting every phrase of every length by itself."""

import random
import re
from collections import Counter, defaultdict

from orderlens.llm.phrases import collocations


def brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and inside(p, q) and 100 * b >= 80 * a for q, b in candidates.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


def test_collocations_match_brute_force(spark):
    draw = random.Random(4)
    vocabulary = ["New", "york", "city", "É", "é", "the", "of", "a", "|", " x", "\x00", "b-c"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "\x1f"]
    rows = []
    for i in range(300):
        text = "".join(w + draw.choices(ends, [30, 3, 3, 2, 2, 2, 1, 1, 1])[0] for w in draw.choices(vocabulary, weights, k=draw.randrange(60)))
        rows.append((draw.choice(["en", "de", None, "und", ""]), text))
    rows += [("en", None), (None, ""), ("fr", "one two"), ("en", "new york city " * 500), ("en", "x" * 100_000), (None, None)]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, text string, phrase string, n int")
    for least, top in ((5, 2000), (30, 7)):
        found = sorted(map(tuple, collocations(docs, least, top).collect()))
        assert found == brute_force(rows, least, top)


def test_no_texts_have_no_collocations(spark):
    for rows in ([], [(None, None)], [("en", " ")]):
        assert collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
