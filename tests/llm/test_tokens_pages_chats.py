"""Token files and counts, page texts, and chats with tool calls."""

import json
import os
import random
import time
import zlib

import numpy as np
import pytest

from orderlens.llm.edit_counts import TokenTree, apply_edits, cut, token_trees
from orderlens.llm.elias_fano import EliasFano
from orderlens.llm.html_text import page_text
from orderlens.llm.token_files import TokenFile, read_documents, to_bytes, write
from orderlens.llm.tokens import WordEncoder, tokenizer_text
from orderlens.llm.tool_calls import format_chats


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_text()


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5, 5, 900], list(range(0, 90_000, 7)), [2**40] * 3, [0] * 1000 + [10**6]])
def test_elias_fano_round_trip(values):
    data = b"xy" + EliasFano.encode(np.array(values, np.int64)) + b"z"
    found = EliasFano(data, 2)
    assert found.all().tolist() == values and found.end == len(data) - 1
    assert [found[i] for i in range(0, len(values), 97)] == values[::97]


def test_encoder_matches_the_library(tokenizer):
    encoder = WordEncoder(tokenizer)
    texts = ["It's  Élan\n\tvital, 12,5!", "a b\x1cc İx", "", "<|endoftext|> x", "don't " * 5]
    texts += ["<|ENDOFTEXT|> A,", "It's. Its, 's. x'S! É. É; a\u0301. A\u030a, ΣΑΣ. K. .", "...a a... a.b. a,, <|endoftext|>. B2. b,"]
    expected = [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])] == expected
    assert encoder.encode([None]) == [b""]


def test_token_files_hold_documents_in_order(spark, scratch_dir, tokenizer):
    rows = [(5, "b c"), (-3, None), (9, "word " * 3000), (None, "x"), (5, "a")]
    files = write(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(scratch_dir, "tokens"), tokenizer)
    found = sorted(read_documents(spark, os.path.join(scratch_dir, "tokens"), files).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens) for r in found] == [(None, 2), (-3, 1), (5, 2), (5, 3), (9, 3001)]
    assert [r.start for r in found] == [0, 2, 3, 5, 8]
    library = WordEncoder(tokenizer).library
    sums = [zlib.crc32(np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")) for _, text in [rows[i] for i in (3, 1, 4, 0, 2)]]
    assert [r.ids_crc32 for r in found] == sums
    held = TokenFile(to_bytes([1, 4], [np.array([7, 2], "<u4").tobytes(), np.array([2], "<u4").tobytes()]))
    assert [held[i].tolist() for i in range(2)] == [[7, 2], [2]] and held.doc_ids() == [1, 4]


def test_no_documents_have_no_tokens(spark, scratch_dir, tokenizer):
    files = write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/tokens", tokenizer)
    assert read_documents(spark, f"{scratch_dir}/tokens", files).count() == 0


def test_edits_count_like_the_whole_text(tokenizer):
    encoder = WordEncoder(tokenizer)

    def count(texts):
        return encoder.count([t.encode() for t in texts])

    draw = random.Random(3)
    text = " ".join(draw.choice(["Über", "lorem", "x.", "12"]) for _ in range(400))
    leaves = cut(text, 30)
    tree = TokenTree(leaves, count(leaves))
    for _ in range(60):
        start, length, new = draw.randrange(-3, len(text) + 9), draw.choice([0, 1, 5, 300]), draw.choice(["", " ", "ab", "p q r", "z" * 50])
        tree.edit(start, length, new, count)
        start = min(max(start, 0), len(text))
        text = text[:start] + new + text[start + length :]
        assert "".join(tree.leaves) == text and [tree.tokens[1]] == count([text])


def test_edits_of_odd_rows(spark, tokenizer):
    kind = "doc_id long, text string, leaves int, edits array<struct<start:long,length:long,replacement:string>>"
    rows = [(1, None, 0, [(0, 4, "new text")]), (2, "a b", 0, None), (3, "a b", 0, [None, (None, 1, "x"), (1, None, None), (2, 1, None)]), (None, "", 0, [])]
    found = apply_edits(token_trees(spark.createDataFrame(rows, kind), tokenizer), tokenizer).collect()
    assert [("".join(r.leaves), r.tokens_before, r.n_tokens) for r in found] == [("new text", 0, 2), ("a b", 2, 2), ("a ", 2, 1), ("", 0, 0)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, None),
        ("", ""),
        ("<p>One <b>two</b><p>Three<br>four", "One two\n\nThree\nfour"),
        ("<head><title>no</title></head><body>a<script>var t='</p>'</script>b<div hidden>c<p>d</div><span style='display: none'>e</span>", "ab"),
        ("<html><head><title>x</title><p>Hello", "Hello"),
        ("<head>\n<meta charset=utf-8><style>p {}</style><noscript><p>no</noscript>\n<img src=a>One<p>two</head> three", "One\n\ntwo three"),
        ("<head><title>x</title> Hello <b>you</b>", "Hello you"),
        ("<ul><li>a<ol><li>x<li>y</ol><li>b</ul>", "-  a\n   1. x\n   2. y\n-  b"),
        ("<table><tr><th>Name<th>N<tr><td>Al<td>1<tr></table>z", "Name  N\nAl    1\n\nz"),
        ("<table><tr><td rowspan=2>A<td colspan=2>Both<td>Z<tr><td>1<td>2<td>3<tr><td colspan=x>B<td>4</table>", "A  Both  Z\n   1  2  3\nB  4"),
        ("<table><tr><td rowspan=0>A<td>1<tr><td>2<tr><td>3<td>4</table>", "A  1\n   2\n   3  4"),
        ("<table><tr><td>a<td><td>b<tr><td>c<td>d</table>", "a     b\nc  d"),
        ("<pre>  a\n    b</pre>", "  a\n    b"),
        ("</div>x &amp; y</p></td><li>z", "x & y\nz"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_page_text(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("part", ["<span>x", "<p><b>x", "<ul><li>x", "<table><tr><td>x", "<div></i>x", "<tr><td colspan=1000>x"])
def test_time_for_a_page_grows_with_its_length(part):
    def seconds(parts):
        begun = time.process_time()
        assert page_text("<table><td>" + part * parts).count("x") == parts
        return time.process_time() - begun

    assert seconds(100_000) < 12 * max(seconds(25_000), 0.1)


def test_chats_link_calls_and_results(spark):
    # Made-up turns; the answer to call 1 lands before its call.
    call = "array<struct<id:string,name:string,arguments:string>>"
    messages = spark.createDataFrame(
        [
            (1, 0, "user", "Weather?", None, None),
            (1, 0, "tool", "12 degrees", None, "c1"),
            (1, 1, "assistant", None, [("c1", "weather", '{"days": 2, "city": "Oslo"}'), ("c2", "weather", '{"days": "two", "x": 1}')], None),
            (1, 2, "assistant", "Mild.", None, None),
            (1, 2, "assistant", "Mild.", None, None),
            (2, None, "tool", None, [], "lost"),
            (2, 300, "assistant", "", [("c1", "none", "{"), None], None),
            (None, 1, "user", "x", None, None),
        ],
        f"conv_id long, turn long, role string, text string, tool_calls {call}, tool_call_id string",
    )
    tools = spark.createDataFrame([("weather", "city", "string", True), ("weather", "days", "number", None)], "tool string, parameter string, type string, required boolean")
    rows = {(r.conv_id, r.part): r for r in format_chats(messages, tools).collect()}
    first = rows[1, 0]
    assert [m.get("content") for m in json.loads(first.messages)] == ["Weather?", None, "12 degrees", "Mild."]
    assert '"arguments":"{\\"city\\":\\"Oslo\\",\\"days\\":2}","id":"c1"' in first.messages
    assert (first.n_messages, first.n_calls, first.n_answered, first.n_invalid, first.n_orphans) == (4, 2, 1, 1, 0)
    assert (rows[2, None].n_orphans, rows[2, 2].n_invalid) == (1, 1) and len(rows) == 3
    assert format_chats(messages.limit(0), tools).count() == 0


def test_answers_follow_their_calls_through_chains_and_circles(spark):
    # Made-up turns: answers that make calls themselves land in any order.
    def call(*names):
        return [(name, "count", '{"n": 123456789012345678901, "m": 1.0, "k": 1.5}') for name in names]

    rows = [
        (1, 0, "first answer of b", None, "b"),
        (1, 1, "answer of a", call("b", "b"), "a"),
        (1, 2, "question", call("a"), None),
        (1, 2, "same turn", call("z"), None),
        (1, 3, "answer of c", call("d"), "c"),
        (1, 4, "end", None, None),
        (2, 5, "one", call("y"), "x"),
        (2, 6, "two", call("x"), "y"),
        (2, 1, "behind", call("w"), "x"),
        (2, 0, "last", None, "w"),
        (2, 7, "itself", call("s"), "s"),
        *((3, 50 - n, str(n), call(f"c{n}"), f"c{n - 1}") for n in range(40)),
    ]
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    messages = spark.createDataFrame(rows, kind).selectExpr("*", "'tool' as role")
    tools = spark.createDataFrame([("count", name, "integer", True) for name in "nmk"], "tool string, parameter string, type string, required boolean")
    found = {r.conv_id: r for r in format_chats(messages, tools).collect()}
    order = {number: [m["content"] for m in json.loads(row.messages)] for number, row in found.items()}
    assert sorted(order[1][:2]) == ["question", "same turn"]
    assert order[1][2:] == ["answer of a", "first answer of b", "answer of c", "end"]
    assert order[2] == ["one", "two", "behind", "last", "itself"] or order[2] == ["one", "two", "behind", "itself", "last"]
    assert order[3] == [str(n) for n in range(40)]
    assert (found[1].n_calls, found[1].n_answered, found[1].n_orphans) == (5, 2, 1)
    wrong = spark.createDataFrame([("count", "n", "integer", True), ("count", "m", "integer", True), ("count", "k", "number", True)], tools.schema)
    assert found[1].n_invalid == 5 and all(r.n_invalid == 0 for r in format_chats(messages, wrong).collect())
