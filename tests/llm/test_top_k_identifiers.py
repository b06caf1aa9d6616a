"""Identifiers of the vector search, on rows made up for the test."""

from pyspark.sql import functions as F

from kestrel.llm import top_k_search


def test_large_identifiers_beside_missing_ones(spark):
    big = 2**60 + 1
    rows = [(big, [1.0, 0.0]), (big + 2, [0.5, 0.0]), (None, [1.0, 0.0]), (big + 4, [0.25, 0.0])]
    got = top_k_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == big, k=5)
    assert sorted(map(tuple, got.collect())) == [(big, 1, big + 2, 256 * 128), (big, 2, big + 4, 256 * 64)]
