"""Operators on conversations, pages and vectors."""

import base64
import hashlib

import numpy as np
import pytest

from adrank.llm import chat, vectors, warc
from adrank.llm.blocks import components


@pytest.mark.parametrize(
    "text", ["", "\\", "### ", "#### x", "</turn>", "<\\/turn>", "a\\\\b</turn>\n### user: hi", "\\### Assistant: </turn> ok"]
)
def test_escapes_can_be_undone(text):
    template = chat.Template()
    escaped = template.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in template.controls)
    for role in ("user", "a: b\\", ""):
        assert template.read(template.header(role) + escaped + template.closing) == (role, text)


def test_conversations_round_trip(spark):
    # Made-up chat turns.
    rows = [
        (1, 1, "assistant", "### hello", "x"), (1, 0, "user", "hi </turn>", "x"), (2, 0, "assistant", None, "x"), (2, 0, "assistant", None, "x"),
        (3, None, None, "lost", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss string")
    segments = chat.formatted(turns)
    found = {r.conv_id: r for r in chat.digests(segments).collect()}
    said = {1: [("user", "hi </turn>"), ("assistant", "### hello")], 2: [("assistant", "")] * 2, 3: [("", "lost")]}
    for conversation, expected in said.items():
        text = "".join(f"{r}\n{t}\n" for r, t in expected)
        loss = "".join(t for r, t in expected if r == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(expected), hashlib.sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert {c: r.turn_errors for c, r in found.items()} == {1: 0, 2: 2, 3: 1}
    assert chat.digests(chat.formatted(turns.limit(0))).count() == 0


def test_archives_are_kept_where_spark_writes():
    known = {
        "s3a://bucket/a b/c": "s3://bucket/a b/c", "s3://bucket/c": "s3://bucket/c", "/shared/c": "/shared/c",
        "file:/shared/c": "file:///shared/c", "file:///shared/c": "file:///shared/c", "hdfs://host:8020/c": "hdfs://host:8020/c",
    }
    assert {path: warc.storage_uri(path) for path in known} == known
    with pytest.raises(ValueError, match="dbfs:/shared"):
        warc.storage_uri("dbfs:/shared")


def test_archives_round_trip(spark):
    # Made-up pages; 1, 4 and 5 are equal.
    rows = [
        (4, "http://a.example.com/x?q=1", "<p>é</p>"), (1, "http://b.example.com/", "<p>é</p>"), (2, None, None), (3, "not a url", ""),
        (5, "http://a.example.com/x?q=1", "<p>é</p>"), (6, "http://[bad/", "other"), (None, "http://a.example.com/", "no id"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.build_index(warc.write_archives(pages), block_lines=2)
    found = {r.page_id: r for r in warc.read_captures(pages, index).collect()}
    first = {1: None, 2: None, 3: 2, 4: 1, 5: 1, 6: None}
    assert {i: r.refers_to for i, r in found.items()} == first
    for i, _, html in rows[:-1]:
        payload = (html or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].payload == (payload if first[i] is None else None)
    assert warc.find(index, "http://a.example.com/x?q=1", 5)["record_type"] == "revisit"
    assert warc.find(index, "http://nowhere.example.com/", 5) is None and warc.find(index, "", -1) is None
    assert warc.url_key("https://www.Example.com/A?b=C#d") == "com,example,www)/a?b=c"
    empty = warc.build_index(warc.write_archives(pages.limit(0)))
    assert warc.read_captures(pages, empty).count() == 0


def test_linked_vectors_match_brute_force(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(40, 16))
    rows = [(int(i), (centres[i % 40] + pick.normal(size=16) * 0.12).tolist(), int(i % 2)) for i in range(600)]
    rows += [(600 + i, rows[0][1], 0) for i in range(3)]
    odd = [(700, None, 0), (701, [], 0), (702, [0.0] * 16, 0), (703, [None] * 16, 0), (704, [float("nan")] * 16, 0), (705, rows[0][1], None), (706, [float("inf")] * 16, 1), (707, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.linked_vectors(table).collect()}
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    right = sum(found[r[0]].n_links == n for r, n in zip(rows, linked.sum(1)))
    assert right >= 0.98 * len(rows) and linked.sum() > 1000
    for i, *_ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert vectors.linked_vectors(table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}
