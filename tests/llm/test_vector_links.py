"""Links between embeddings against plain pairwise comparison, on vectors made up for the tests."""

import numpy as np
import pytest

from kestrel.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, n long, vector string, place int"


def make_table(spark, rows):
    """Rows of identifier, vector and label, with further columns whose names clash."""
    return spark.createDataFrame([(i, v, label, 7, "x", None) for i, v, label in rows], SCHEMA).repartition(5)


def brute_force(rows, cosine):
    def usable(vector, label):
        return label is not None and vector and None not in vector and np.isfinite(vector).all() and np.any(vector)

    width = max(len(v or []) for _, v, _ in rows)
    known = [i for i, (_, v, label) in enumerate(rows) if usable(v, label)]
    x = np.array([np.pad(np.float32(rows[i][1]).astype(float), (0, width - len(rows[i][1]))) for i in known])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in known])
    links = (x @ x.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    out = {i: (0, rows[i][0]) for i in range(len(rows))}
    ids = np.array([rows[i][0] for i in known])
    lowest = ids.copy()
    while True:
        lower = np.minimum(lowest, np.where(links, lowest, lowest.max()).min(axis=1))
        if (lower == lowest).all():
            break
        lowest = lower
    out.update({i: (int(links[k].sum()), int(lowest[k])) for k, i in enumerate(known)})
    return sorted((rows[i][0], n, c, rows[i][0] == c) for i, (n, c) in out.items())


def make_rows(rng, width=6, n=900):
    """Scattered vectors, chains, a tight group with outliers, copies and unusable rows."""
    x = rng.normal(size=(n, width))
    centre = rng.normal(size=width)
    x[200:400] = centre + rng.normal(scale=0.04, size=(200, width)) * np.linalg.norm(centre)
    x[400:500] = centre + rng.normal(scale=0.2, size=(100, width)) * np.linalg.norm(centre)
    x[500:560] = x[500]
    rows = [(i, v.tolist(), 1 if 200 <= i < 560 else i % 3) for i, v in enumerate(np.float32(x * rng.choice([1e-3, 1, 50], n)[:, None]))]
    odd = [None, [], [0.0] * width, [1.0, None] + [0.0] * (width - 2), [float("nan")] * width, [float("inf")] + [1.0] * (width - 1),
           [1.0], [2.0, -0.0], [2.0, 0.0], [1e-30] * width, [1e30] * width]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(n + 50 + i, rows[0][1], None) for i in range(3)]


@pytest.mark.parametrize("cosine,small", [(0.93, True), (0.93, False), (0.7, True), (0.999, True)])
def test_links(spark, monkeypatch, cosine, small):
    if small:  # many cells and blocks, and joins that do not fit a broadcast
        monkeypatch.setattr(vector_links, "CELL_ROWS", 64)
        monkeypatch.setattr(vector_links, "VECTORS_BROADCAST", 5)
    rows = make_rows(np.random.default_rng(2))
    got = vector_links.linked_vectors(make_table(spark, rows), cosine).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, cosine)


def test_core_is_not_compared(spark, monkeypatch):
    """Members of a tight group reach no comparison, however many they are."""
    seen = []
    monkeypatch.setattr(vector_links, "CELL_ROWS", 50)
    pivots = {1: (np.array([1]), np.array([[1.0, 0.0]]))}
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({
        "node": [0, 1, 2], "label": pa.array([1, 1, 1], pa.int32()), "vector": [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0]], "n": [1, 1, 1]})
    for out in vector_links._place(pivots, np.arccos(0.93))(iter([batch])):
        seen += zip(out["home"].to_pylist(), out["places"].to_pylist())
    assert seen == [(2, [3]), (2, [3]), (3, [3])]


def test_repeated_and_missing_identifiers(spark):
    rows = [(2**60 + 1, [1.0, 0.0], 1), (2**60 + 1, [1.0, 0.0], 1), (None, [1.0, 0.1], 1), (None, [0.0, 1.0], 1), (None, None, 1)]
    got = vector_links.linked_vectors(make_table(spark, rows), 0.93).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(2**60 + 1, 2, 2**60 + 1, True)] * 2 + [(None, 2, 2**60 + 1, False), (None, 0, None, True), (None, 0, None, True)], key=str)
    assert vector_links.linked_vectors(make_table(spark, rows).limit(0), 0.93).count() == 0
