"""Best-fit packing of sequences into training samples of several permitted lengths.

Sequences are taken longest first.  Each goes into the open bin that it fills
best; when none has room, a new bin is opened.  How large a bin to open is
decided jointly for all lengths: starting from the smallest length that holds
the sequence, larger ones are tried for one length class after another and
kept when they make the whole packing cheaper.  At the end every bin shrinks
to the smallest permitted length that holds its contents.

Lengths are counted in tokens, with an end mark after every sequence, so a sample
never exceeds its length once it is encoded.

A task packs the rows it reads in blocks of bounded size, so nothing is
shuffled and no group grows with the table.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import slices
from orderlens.llm.tables import read
from orderlens.llm.tokens import WordEncoder, share_tokenizer, shared_encoder, tokenizer_text
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

LENGTHS = (512, 1024, 2048, 4096, 8192)
MODEL_WIDTH = 4096
BLOCK_ROWS = 50_000
BLOCK_BYTES = 16 << 20
_WORD = re.compile(rb"[^ \t-\r]+")


def bin_cost(length: int, width: int = MODEL_WIDTH) -> float:
    """Relative cost of training on one sample: attention adds a share that grows with its length."""
    return length * (1 + length / (6 * width))


def best_fit(sizes: list[int], opened: dict[int, int]) -> tuple[list[int], list[int]]:
    """Put ``sizes`` (descending) into best-fitting bins.

    ``opened`` gives the capacity of a bin opened for a size.  Returns each
    size's bin and each bin's contents.
    """
    most = max(opened.values(), default=0)
    waiting: list[list[int]] = [[] for _ in range(most + 1)]
    rooms = 0  # bit r is set when some bin has room for exactly r more
    chosen, filled = [], []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, number = opened[size], len(filled)
            filled.append(0)
        filled[number] += size
        chosen.append(number)
        if room > size:
            waiting[room - size].append(number)
            rooms |= 1 << (room - size)
    return chosen, filled


def pack_block(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Cheapest packing found for ``sizes`` (descending): bin of each size, contents and length of each bin."""

    def shrunk(filled: list[int]) -> list[int]:
        return [lengths[bisect_left(lengths, n)] for n in filled]

    def attempt(choice: list[int]) -> tuple[float, list[int], list[int]]:
        chosen, filled = best_fit(sizes, {n: lengths[choice[bisect_left(lengths, n)]] for n in set(sizes)})
        return sum(map(bin_cost, shrunk(filled))), chosen, filled

    choice = list(range(len(lengths)))
    best = attempt(choice)
    for size_class in {bisect_left(lengths, n) for n in set(sizes)}:
        for larger in range(size_class + 1, len(lengths)):
            other = [*choice[:size_class], larger, *choice[size_class + 1 :]]
            found = attempt(other)
            if found[0] < best[0]:
                best, choice = found, other
    return best[1], best[2], shrunk(best[2])


def pack(sequences: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack ``doc_id`` / ``length`` rows into samples.

    A sequence longer than the largest permitted length is cut into pieces.
    Returns one row per piece: ``doc_id``, ``start`` and ``tokens`` (its range in
    the sequence), ``sample`` (id of the bin), ``sample_length`` and ``place``
    (where the piece begins in the sample).  A null or empty sequence gives one
    row with 0 tokens and no sample.
    """
    most = F.lit(max(lengths)).cast("long")
    size = F.coalesce(F.col("length"), F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), most)
    pieces = sequences.select("doc_id", size.alias("length"), F.explode(starts).alias("start"))
    return _fill(pieces.select("doc_id", "start", F.least(F.col("length") - F.col("start"), most).alias("tokens")), lengths)


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``length`` (tokens and one end mark) of documents; a null text counts as empty."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in slices(batches, "text"):
            counts = encoder.count(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n + 1 for n in counts], pa.int64())], ["doc_id", "length"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, length long")


def pack_texts(docs: DataFrame, tokenizer: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack texts into samples.

    ``docs`` has ``doc_id``, ``text`` and ``first_word``, the place in the
    document where the text begins.  A text too long for a sample is cut between
    words; a single word too long for one is cut as well.  Returns one row per
    piece: ``doc_id``, ``start`` and ``words`` (its range of words in the document),
    ``text`` (so that a sample is complete in itself), ``tokens`` (with an end mark),
    ``sample``, ``sample_length`` and ``place``.  A text without words gives one row
    with 0 tokens and no sample.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    room = max(lengths) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in slices(batches, "text"):
            rows, start, words, texts, tokens = [], [], [], [], []
            given = batch.column("text").cast(pa.binary()).to_pylist()
            for row, (text, first, count) in enumerate(zip(given, batch.column("first_word").to_pylist(), encoder.count(given))):
                for at, n, part, size in [(0, len((text or b"").split()), text, count)] if count <= room else cut_text(text, room, encoder):
                    rows.append(row)
                    start.append(None if first is None else first + at)
                    words.append(n)
                    texts.append(part)
                    tokens.append(size + 1 if n or size else 0)
            columns = [pa.array(start, pa.int64()), pa.array(words, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns], ["doc_id", "start", "words", "text", "tokens"])

    pieces = docs.select("doc_id", "text", F.col("first_word").cast("long").alias("first_word"))
    return _fill(pieces.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, start long, words long, text string, tokens long"), lengths)


def cut_text(text: bytes, room: int, encoder: WordEncoder) -> Iterator[tuple[int, int, bytes, int]]:
    """Pieces of a UTF-8 text of at most ``room`` tokens: first word, words begun in the piece, the piece and its tokens."""
    begun, at, words, tokens = 0, 0, 0, 0
    for number, found in enumerate(_WORD.finditer(text)):
        size = encoder.count([found[0]])[0]
        if tokens and tokens + size > room:
            yield at, words, text[begun : found.start()], tokens
            begun, at, words, tokens = found.start(), number, 0, 0
        words += 1
        tokens += size
        if size > room:
            *full, last = _cut_word(text[begun : found.end()], room, encoder)
            for part, count in full:
                yield at, words, part, count
                at, words = number + 1, 0
            begun, tokens = found.end() - len(last[0]), last[1]
    yield at, words, text[begun:], tokens


def _cut_word(word: bytes, room: int, encoder: WordEncoder) -> Iterator[tuple[bytes, int]]:
    """Parts of a word that have at most ``room`` tokens each, and those; halved until they fit."""
    waiting = [word.decode()]
    while waiting:
        part = waiting.pop()
        count = encoder.count([part.encode()])[0]
        if count <= room or len(part) == 1:
            yield part.encode(), count
        else:
            waiting += [part[len(part) // 2 :], part[: len(part) // 2]]


def _fill(pieces: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Add ``sample``, ``sample_length`` and ``place`` to pieces of ``tokens`` tokens."""
    lengths = tuple(sorted(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for block in _blocks(batches):
            sizes = block.column("tokens").to_numpy()
            order = np.argsort(-sizes, kind="stable")
            order = order[: np.count_nonzero(sizes)]
            chosen, filled, final = pack_block(sizes[order].tolist(), lengths)
            sample, length, place = (np.full(len(sizes), -1, np.int64) for _ in range(3))
            at = [0] * len(filled)
            for row, number in zip(order.tolist(), chosen):
                sample[row], length[row], place[row] = first + number, final[number], at[number]
                at[number] += int(sizes[row])
            first += len(filled)
            columns = [pa.array(x, mask=x < 0) for x in (sample, length, place)]
            yield from pa.Table.from_arrays([*block.columns, *columns], [*block.column_names, "sample", "sample_length", "place"]).to_batches()

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(run, f"{schema}, sample long, sample_length long, place long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``BLOCK_ROWS`` rows or ``BLOCK_BYTES`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS or sum(batch.nbytes for batch in held) >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into samples."""
    return pack(token_lengths(read(spark, data_dir, "documents", "doc_id", "text"), tokenizer_text()))
