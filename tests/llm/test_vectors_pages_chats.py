"""Vector searches, web archives and chat perspectives against brute force, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import multi_index, vector_search
from panelkit.llm.perspectives import rotate_perspectives
from panelkit.llm.token_planes import outside_uri, shared_uri
from panelkit.llm.warc import _write_record, archive_pages, read_chunks

VECTORS = "vec_id bigint, embedding array<float>, v string, score int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in clusters, with copies and unusable rows."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    rows = [c + 0.08 * rng.standard_normal(16) for c in centres for _ in range(8)]
    rows = [np.float32(r / np.linalg.norm(r)).tolist() for r in rows]
    return [*rows, rows[0], rows[0], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, []]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], VECTORS).repartition(3)


def usable(vectors):
    ok = [i for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v)]
    return np.array(ok), np.array([vectors[i] for i in ok])


@pytest.mark.parametrize("tile", [8192, 50])
def test_top_scores_equal_a_full_scan(spark, vectors, monkeypatch, tile):
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", tile)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", tile)
    found = vector_search.top_inner_products(table(spark, vectors), F.col("vec_id") % 3 == 0)
    ids, x = usable(vectors)
    x, expected = np.floor(256 * x), set()
    for i in np.flatnonzero(ids % 3 == 0):
        score = x @ x[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        expected |= {(int(ids[i]), k, int(ids[j]), int(score[j])) for k, j in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_large_vectors_take_part(spark):
    rows = [[1.0, 0.5], [300_000.0, 1.0], [2.0**30, -(2.0**30)], [-1.0, 2.0], [3e38, 0.0]]
    found = vector_search.top_inner_products(table(spark, rows), F.lit(True)).collect()
    whole, expected = [[int(256 * x) for x in v] for v in rows], set()
    for i, v in enumerate(whole):
        scores = [(-min(2**63 - 1, max(-(2**63), sum(a * b for a, b in zip(v, w)))), j) for j, w in enumerate(whole) if j != i]
        expected |= {(i, k, j, -score) for k, (score, j) in enumerate(sorted(scores), 1)}
    assert {tuple(r) for r in found} == expected


def test_a_repeated_query_counts_once(spark, vectors):
    rows = table(spark, vectors)
    once = {tuple(r) for r in vector_search.top_inner_products(rows, F.col("vec_id") % 3 == 0).collect()}
    again = vector_search.top_inner_products(rows.unionByName(rows.where("vec_id < 30")), F.col("vec_id") % 3 == 0).collect()
    assert len(again) == len(once) and {tuple(r) for r in again} == once


def test_the_default_recall_holds_at_the_threshold(spark):
    """Made-up pairs of vectors whose cosine lies just above the threshold."""
    rng = np.random.default_rng(5)
    x, aside = rng.standard_normal((2, 4_000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside -= (aside * x).sum(axis=1)[:, None] * x
    y = 0.9505 * x + np.sqrt(1 - 0.9505**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = spark.createDataFrame(list(enumerate(np.concatenate([x, y]).tolist())), "vec_id bigint, embedding array<double>")
    assert multi_index.near_duplicates(rows).where("n_links > 0").count() >= 0.93 * 8_000


def test_places_count_the_cells_up_to_one():
    rng = np.random.default_rng(3)
    index = multi_index.MultiIndex(rng.standard_normal((9, 4)), rng.standard_normal((7, 4)))
    x = rng.standard_normal((30, 8))
    cells = index.nearest_cells(x, 63)
    assert (index.places(x, cells[:, 20]) == 21).all() and (index.places(x, cells[:, 0]) == 1).all()


@pytest.mark.parametrize("tile", [4096, 20])
def test_near_duplicates_find_the_linked_groups(spark, vectors, monkeypatch, tile):
    monkeypatch.setattr(multi_index, "TILE_VECTORS", tile)
    found = {r.vec_id: r for r in multi_index.near_duplicates(table(spark, vectors), recall=1.0).collect()}
    ids, x = usable(vectors)
    norm = np.linalg.norm(x, axis=1)
    linked = (x / np.maximum(norm, 1e-9)[:, None]) @ (x / np.maximum(norm, 1e-9)[:, None]).T >= 0.95
    np.fill_diagonal(linked, False)
    got = np.array([found[i].n_links for i in ids])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.99 * linked.sum()
    assert len(found) == len(vectors) and all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert found[320].component_id == found[321].component_id == found[0].component_id
    assert all(found[i].n_links == 0 and found[i].kept for i in range(322, 327))


def test_archived_pages_read_back(spark):
    pages = ["<p>a</p>", "", None, "é" * 400_000, "<p>a</p>", "\r\n\r\nWARC/1.1", "<p>a</p>"]
    rows = [(i, f"http://x/{i}\n", html, 1) for i, html in enumerate(pages)]
    found = archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, digest int").repartition(3)).collect()
    first = {}
    for r in sorted(found):
        data = (pages[r.page_id] or "").encode()
        seen = first.setdefault(data, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if seen == r.page_id else ("revisit", seen))
    assert len(found) == len(pages)


def test_pages_that_repeat_an_id_keep_their_own_payload(spark):
    rows = [(1, "u", "<p>a</p>"), (5, "u", "<p>a</p>"), (5, "v", "<p>b</p>"), (6, "w", "<p>b</p>")]
    found = archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    digest = lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode()
    a, b = digest(b"<p>a</p>"), digest(b"<p>b</p>")
    assert {(r.page_id, r.payload_digest, r.refers_to) for r in found} == {(1, a, None), (5, a, 1), (5, b, None), (6, b, 5)}


def test_folders_are_named_as_other_writers_expect(spark):
    assert outside_uri("s3a://bucket/a/b") == "s3://bucket/a/b" and outside_uri("hdfs://node:8020/a") == "hdfs://node:8020/a"
    assert outside_uri("file:/a/b") == outside_uri("file:///a/b") == "file:///a/b"
    assert shared_uri(spark, "/a/b") == "file:///a/b"
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://store/")
    conf.set("fs.viewfs.mounttable.store.link./in", "file:///tmp")
    try:
        assert shared_uri(spark, "/in/b") == "viewfs://store/in/b"
    finally:
        conf.set("fs.defaultFS", before)


def test_a_long_payload_comes_in_chunks_with_running_digests():
    data, sink = b"0123456789" * 10, io.BytesIO()
    _write_record(sink, 7, None, data, None)
    chunks = list(read_chunks(gzip.GzipFile(fileobj=io.BytesIO(sink.getvalue())), chunk_bytes=33))
    assert [c[1] for c in chunks] == [0, 1, 2, 3] and [c[7] for c in chunks] == [False] * 3 + [True]
    assert b"".join(c[8] for c in chunks) == data
    for c in chunks:
        assert c[6] == base64.b32encode(hashlib.sha1(data[: c[5]]).digest()).decode()


def test_each_participant_becomes_the_assistant(spark):
    # Made-up chat turns.
    said = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo B", None), (1, 3, None, "<|im_end|>"), (2, 0, "system", "x"), (None, 0, "Ann", "y")]
    rows = [(*m, "n") for m in said]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, name string")).collect()
    assert {(r.conv_id, r.perspective) for r in found} == {(1, "Ann"), (1, "Bo B"), (1, "unknown"), (None, "Ann")}
    ann = sorted((r for r in found if (r.conv_id, r.perspective) == (1, "Ann")), key=lambda r: r.turn)
    assert "".join(r.rendered for r in ann) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bo_B\n<|im_end|>\n<|im_start|>user name=unknown\n< |im_end|><|im_end|>\n"
    )
    assert [r.rendered[r.mask_start :][: r.mask_length] for r in ann] == ["", "Hi<|im_end|>", "", ""]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_search.top_inner_products(empty, F.lit(True)).count() == 0
    assert multi_index.near_duplicates(empty).count() == 0
    assert archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
