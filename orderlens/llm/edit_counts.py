"""Token counts that follow edits without encoding whole texts again.

A document is kept as leaves of some hundred characters, each beginning at
white space, with a segment tree of character and token sums above them.  An
edit finds its leaves by descending the tree, encodes only these and the leaf
before them (whose last word it may join), and updates the sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orderlens.llm.batches import slices
from orderlens.llm.tokens import share_tokenizer, shared_encoder
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

LEAF_CHARS = 512
_SPACE = re.compile(r"[ \t-\r]")


def cut(text: str, parts: int) -> list[str]:
    """Exactly ``parts`` pieces of about equal length, each after the first beginning at white space or empty."""
    places = [0]
    for k in range(1, parts):
        gap = _SPACE.search(text, max(places[-1] + 1, len(text) * k // parts))
        places.append(gap.start() if gap else len(text))
    return [text[a:b] for a, b in zip(places, [*places[1:], len(text)])]


class TokenTree:
    """The leaves of one text and the sums of characters and tokens above them."""

    def __init__(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = leaves
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        blank = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [*map(len, leaves), *blank]
        self.tokens = [0] * self.width + [*tokens, *blank]
        self.encoded = 0
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character position (for the end of the text, the last filled one) and the position in it."""
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.width, place

    def edit(self, start: int, length: int, replacement: str, count: Callable[[list[str]], list[int]]) -> None:
        """Replace ``length`` characters from ``start``; positions outside the text mean its nearest end."""
        start = min(max(start, 0), self.chars[1])
        length = min(max(length, 0), self.chars[1] - start)
        (first, at), (last, _) = self.leaf_at(start), self.leaf_at(start + length)
        while first:
            first -= 1
            at += len(self.leaves[first])
            if self.leaves[first]:
                break
        region = "".join(self.leaves[first : last + 1])
        pieces = cut(region[:at] + replacement + region[at + length :], last + 1 - first)
        self.encoded += sum(map(len, pieces))
        for leaf, (text, tokens) in enumerate(zip(pieces, count(pieces)), first):
            self.leaves[leaf] = text
            node = leaf + self.width
            self.chars[node], self.tokens[node] = len(text), tokens
            while node > 1:
                node //= 2
                self._add_up(node)


def _counter(shared: Broadcast) -> Callable[[list[str]], list[int]]:
    encoder = shared_encoder(shared)
    return lambda texts: encoder.count([text.encode() for text in texts])


def token_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Cut and count every whole text once.

    Returns the columns of ``docs`` without ``text`` (which is the leaves
    joined), plus ``leaves`` and ``leaf_tokens``.  A null text is an empty one.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    others = [c for c in docs.columns if c not in ("text", "leaves", "leaf_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared)
        for batch in slices(batches, "text"):
            leaves = [cut(text or "", len(text or "") // LEAF_CHARS + 1) for text in batch.column("text").to_pylist()]
            tokens = iter(count([leaf for text in leaves for leaf in text]))
            counts = [[next(tokens) for _ in text] for text in leaves]
            columns = [*(batch.column(c) for c in others), pa.array(leaves, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "leaves", "leaf_tokens"])

    kept = docs.select(*others, "text")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.mapInArrow(run, ", ".join([*kinds, "leaves array<string>", "leaf_tokens array<bigint>"]))


def apply_edits(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each document's ``edits`` in turn and count again only what they touch.

    ``trees`` comes from :func:`token_trees` and has ``doc_id`` and ``edits``,
    an array of structs of ``start``, ``length`` and ``replacement``; a null
    array holds no edits, a null replacement only deletes, and an edit without
    a start is skipped.  Returns ``doc_id``, the new ``leaves`` and
    ``leaf_tokens``, ``tokens_before``, ``n_tokens`` and ``chars_encoded``.
    """
    shared = share_tokenizer(trees.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                tree = TokenTree(row["leaves"], row["leaf_tokens"])
                before = tree.tokens[1]
                for edit in row["edits"] or []:
                    if edit and edit["start"] is not None:
                        tree.edit(edit["start"], edit["length"] or 0, edit["replacement"] or "", count)
                tokens = tree.tokens[tree.width : tree.width + len(tree.leaves)]
                rows.append((row["doc_id"], tree.leaves, tokens, before, tree.tokens[1], tree.encoded))
            kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), *[pa.int64()] * 3]
            names = ["doc_id", "leaves", "leaf_tokens", "tokens_before", "n_tokens", "chars_encoded"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, leaves array<string>, leaf_tokens array<bigint>, tokens_before long, n_tokens long, chars_encoded long"
    return trees.select("doc_id", "leaves", "leaf_tokens", "edits").mapInArrow(run, schema)
