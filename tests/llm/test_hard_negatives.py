"""Hard negatives against plain pairwise comparison, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives


def brute_force(rows, is_anchor, low=50, high=95):
    width = max(len(v or []) for _, v, _ in rows)
    known = sorted((i, label, np.pad(np.floor(256 * np.float32(v).astype(float)), (0, width - len(v)))) for i, v, label in rows
                   if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all())
    x = np.array([v for *_, v in known])
    out = []
    for i, label, v in known:
        if not is_anchor(i):
            continue
        scored = sorted((-int(s), j, other) for (j, other, _), s in zip(known, x @ v) if j != i)
        for ps, positive, _ in [r for r in scored if r[2] == label][:5]:
            fit = [(j, -s) for s, j, other in scored if other != label and low * -ps <= 100 * -s <= high * -ps][:3]
            out += [(i, positive, rank + 1, j, -ps, s) for rank, (j, s) in enumerate(fit)]
    return sorted(out)


def make_rows(seed):
    """Clustered and scattered vectors with ties, copies and unusable rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([centres[rng.integers(0, 12, 500)] + rng.normal(scale=0.3, size=(500, 8)), rng.normal(size=(200, 8))]) / 3
    x[600:640] = x[600]
    x[650:655] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(np.float32(x))]
    odd = [None, [], [1.0, None], [float("nan")] * 8, [float("-inf")] * 8, [0.5, 0.25]]
    return rows + [(700 + 5 * i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1), (800, rows[0][1], None)]


def make_table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", None) for i, v, label in rows],
                                 "vec_id long, embedding array<float>, label int, id string, cluster int").repartition(4)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives(spark, monkeypatch, small):
    if small:  # several clusters, each with several blocks and long lists
        for name, value in [("ANCHORS_PER_CENTRE", 20), ("REQUEST_BLOCK", 30), ("CANDIDATE_BLOCK", 100), ("STEP", 16)]:
            monkeypatch.setattr(hard_negatives, name, value)
    rows = make_rows(4)
    got = hard_negatives.mine(make_table(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert len(got) > 300
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 5 == 0)


def test_walk_stops_early(monkeypatch):
    """A member reads no further than its bound allows."""
    import pyarrow as pa
    steps = []
    products = hard_negatives.products
    monkeypatch.setattr(hard_negatives, "STEP", 10)
    monkeypatch.setattr(hard_negatives, "products", lambda a, b: steps.append(len(b)) or products(a, b))
    requests = pa.table({"anchor_id": [1], "positive_id": [2], "label": [0], "terms": [[100, 0]], "low": [5000], "high": [9500], "cluster": [0]})
    turn = np.linspace(0, np.pi, 1000)
    candidates = pa.table({"id": np.arange(10, 1010), "label": np.ones(1000, np.int64),
                           "terms": [[int(100 * np.cos(t)), int(100 * np.sin(t))] for t in turn]})
    found = hard_negatives.walk(3, same_label=False)(requests, candidates)
    assert found["score"].to_pylist() == [9500, 9500, 9500] and sum(n == 10 for n in steps) < 20


def test_repeated_identifiers_and_empty(spark):
    rows = [(2**60, [1.0, 0.0], 1), (2**60, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.75, 0.5], 2), (3, [0.1, 0.5], 3)]
    got = hard_negatives.mine(make_table(spark, rows), F.col("vec_id") == 2**60).collect()
    assert [tuple(r) for r in got] == [(2**60, 2, 1, 3, 65536, 49152)]
    assert hard_negatives.mine(make_table(spark, rows).limit(0), F.col("vec_id") > 0).count() == 0
