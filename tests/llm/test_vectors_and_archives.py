"""Vector operators against brute force, and archives against hashlib, on made-up rows."""

import base64
import hashlib

import numpy as np
import pytest

from orderflow.llm import neighbours, vector_duplicates, warc

NAN = float("nan")


def made_up_vectors():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.25 * draw.normal(size=16)).tolist()) for i in range(240)]
    rows += [(240 + i, [2 * x for x in rows[i][1]]) for i in range(5)]
    odd = [None, [], [0.0] * 16, [NAN] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return rows + [(300 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])] + rows[:2]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<double>")


def test_links_and_components(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "LEAF_VECTORS", 16)
    rows = {i: np.array(v) for i, v in made_up_vectors() if i is not None and i < 300}
    unit = {i: v / np.linalg.norm(v) for i, v in rows.items()}
    near = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.9} for i in unit}
    least = dict(zip(unit, unit))
    for _ in unit:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in unit}
    for r in vector_duplicates.vector_links(vectors, 0.9).collect():
        assert (r.n_links, r.component) == (len(near.get(r.id, ())), least.get(r.id, r.id))
    assert vector_duplicates.vector_links(vectors.limit(0), 0.9).count() == 0


def test_nearest_recall_and_scores(spark, vectors):
    rows = {i: np.array(v) for i, v in made_up_vectors() if i is not None and i < 300}
    found = {}
    for r in neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect():
        assert abs(r.score - rows[r.query_id] @ rows[r.id]) < 1e-12
        found.setdefault(r.query_id, []).append((r.rank, r.id))
    hits = 0
    for q, near in found.items():
        assert sorted(k for k, _ in near) == list(range(1, 11))
        best = sorted((i for i in rows if i != q), key=lambda i: (-(rows[q] @ rows[i]), i))[:10]
        hits += len(set(best) & {i for _, i in near})
    assert len(found) == len([i for i in rows if i % 20 == 0])
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(vectors.limit(0), vectors, 10).count() == 0


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_archives_store_equal_payloads_once(spark, tmp_path, least_bytes):
    pages = [(1, "http://a", "same page"), (2, "http://b\r\nX: 1", "same page"), (3, None, ""), (4, "u", None),
             (5, "u", "naïve\r\n\r\nWARC/1.1\r\n\r\n漢"), (5, "u", "naïve\r\n\r\nWARC/1.1\r\n\r\n漢"), (None, "n", "same page")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.capture_pages(df, str(tmp_path / "all"))
    warc.deduplicate_archives(spark, str(tmp_path / "all"), str(tmp_path / "once"), least_bytes)
    rows = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "once"), payloads=True)).collect()
    text = {str(i): h or "" for i, _, h in pages} | {None: "same page"}
    assert len(rows) == len(pages)
    for r in rows:
        body = text[r.key].encode()
        assert r.payload_bytes == len(body)
        assert r.digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload == (text[r.key] if r.record_type == "response" else "")
    revisits = {(r.key, r.refers_to_key) for r in rows if r.record_type == "revisit"}
    assert revisits == {("1", "2"), (None, "2"), ("5", "5")} | ({("3", "4")} if least_bytes == 0 else set())


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.capture_pages(none, str(tmp_path / "all"))
    warc.deduplicate_archives(spark, str(tmp_path / "all"), str(tmp_path / "once"))
    assert warc.read_archives(spark, str(tmp_path / "once")).count() == 0


def test_equal_vectors_are_ranked_by_id(spark):
    """Made-up vectors, each there four times, in several blocks."""
    draw = np.random.default_rng(8)
    rows = [(i, v) for k, v in enumerate(draw.normal(size=(150, 24)).tolist()) for i in (k, k + 200, k + 400, k + 600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 8).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    for query, near in found.items():
        near = sorted(near)
        assert [i for _, i, _ in near[:3]] == [i for i in range(query % 200, 800, 200) if i != query]
        assert [i for _, i, _ in near] == [i for _, i in sorted((-s, i) for _, i, s in near)]
        assert len({s for _, i, s in near if i % 200 == near[4][1] % 200}) == 1
