"""Vector searches against brute force, and WARC archives with damage made for the test."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm import neighbours, topk, warc

SCHEMA = "vec_id long, embedding array<float>, size string, shard string"


def vectors(spark, n: int = 700):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(n, 12)) * rng.gamma(2, 1, (n, 1))
    data[20:40] = data[10]
    rows = {i: x.astype(np.float32).astype(float).tolist() for i, x in enumerate(data)}
    odd = [(n, None), (n + 1, []), (n + 2, [None] * 12), (n + 3, [float("nan")] * 12), (n + 4, [float("inf")] * 12)]
    return rows, spark.createDataFrame([(i, x, "a", "b") for i, x in [*rows.items(), *odd]], SCHEMA)


def test_largest_products_are_exact(spark):
    rows, df = vectors(spark)
    whole = np.floor(256 * np.array(list(rows.values()))).astype(int)
    want = []
    for q in range(0, len(rows), 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != q][:5]
        want += [(q, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    got = topk.top_products(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == want
    assert topk.top_products(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_reach_the_recall(spark):
    rows, df = vectors(spark)
    data, hits = np.array(list(rows.values())), 0
    got: dict[int, dict[int, float]] = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    for q, found in got.items():
        far = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        assert all(score == pytest.approx(far[i], abs=1e-12) for i, score in found.items()) and len(found) == 10
        hits += len({i for i in np.argsort(far, kind="stable") if i != q and far[i] <= max(found.values())} & set(found))
        hits -= sum(far[i] > np.sort(np.delete(far, q))[9] for i in found)
    assert len(got) == 70 and hits >= 0.9 * 700
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


PAGES = [(1, "http://a/ b\r\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\nfake: x\r\n\r\n"),
         (6, "u", "é" * 5000), (6, "u", "é" * 5000)]


@pytest.mark.parametrize("least", [0, 3])
def test_archives_round_trip(spark, tmp_path, least):
    warc.write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_path}/w", least)
    got = sorted((r.record_id, r.type, r.refers_to, r.payload_bytes, r.payload and r.payload.decode())
                 for r in warc.read_warc(spark, f"{tmp_path}/w/records").collect())
    name = lambda i: f"{warc.PAGE_ID}{i}"
    empty = (name(4), "revisit", name(3), 0, None) if least == 0 else (name(4), "response", None, 0, b"")
    want = [(name(1), "response", None, 4, "same"), (name(2), "revisit", name(1), 4, None), (name(3), "response", None, 0, b""), empty,
            (name(5), "response", None, len(PAGES[4][2]), PAGES[4][2]), *[(name(6), "response", None, 10000, "é" * 5000)] * 2]
    assert [x[:4] for x in got] == [x[:4] for x in want]
    assert [x[4] for x in got if x[4]] == [x[4] for x in want if x[4]]


def test_damaged_archives_are_salvaged():
    whole = [warc.record(i, "u", b"page %d" % i, None, "2020-01-01T00:00:00Z") + b"\r\n\r\n" for i in range(4)]
    ids = lambda data: [x.headers.get("warc-record-id", "gap")[-2:-1] if not x.problem else "gap" for x in warc.salvage(data)]
    assert ids(b"".join(whole)) == ["0", "1", "2", "3"]
    assert ids(whole[0] + whole[1][:-20] + whole[2] + b"junk" + whole[3]) == ["0", "gap", "2", "gap", "3"]
    changed = whole[1].replace(b"page 1", b"page X")
    packed = [gzip.compress(x) for x in whole]
    assert ids(whole[0] + changed + whole[2]) == ["0", "gap", "2"]
    assert ids(packed[0] + packed[1][:30] + packed[2] + packed[3][:-1]) == ["0", "gap", "2", "3", "gap"]
    gaps = [x for x in warc.salvage(b"xx" + whole[0] + b"yyy") if x.problem]
    assert [(x.offset, x.length) for x in gaps] == [(0, 2), (2 + len(whole[0]), 3)]


def test_damaged_gzip_members_keep_their_valid_records():
    noise = lambda i: np.random.default_rng(i).bytes(3000).hex().encode()  # made up, so that members stay long
    whole = [warc.record(i, "u", noise(i), None, "2020-01-01T00:00:00Z") + b"\r\n\r\n" for i in range(6)]
    ids = lambda data: [x.headers["warc-record-id"][-2:-1] if not x.problem else "gap" for x in warc.salvage(data)]
    changed = whole[1].replace(b"HTTP/1.1 200", b"HTTP/1.1 404")
    assert ids(gzip.compress(whole[0] + changed + whole[2])) == ["0", "gap", "2"]
    for level in (0, 9):
        stream, single = gzip.compress(b"".join(whole[:4]), level), gzip.compress(whole[4], level)
        cut = stream[: len(stream) * 5 // 8]
        assert ids(cut) == ["0", "1", "gap"]
        assert ids(cut + single + whole[5]) == ["0", "1", "gap", "4", "5"]
        assert ids(cut + gzip.compress(whole[4]) + whole[5]) == ["0", "1", "gap", "4", "5"]
        for lost in range(1, 9):  # of the checksum and size at the end
            assert ids(stream[:-lost] + single) == ["0", "1", "2", "3", "gap", "4"]
        assert ids(stream[:-8] + bytes(8) + single) == ["0", "1", "2", "3", "gap", "4"]
        found = list(warc.salvage(cut + single))
        assert sum(x.length for x in found) == len(cut + single)
