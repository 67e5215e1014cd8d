"""The corpus jobs over a folder of tables: columns, one row per input, and what their figures must add up to."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from topictally.llm import queries


def test_whitened_embeddings(spark, sf0001):
    found = queries.whitened_embeddings(spark, sf0001)
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null").count()
    assert dict(found.dtypes)["deviation"] == "bigint" and found.count() == 32 * vectors
    assert found.agg(F.max("identity_error")).first()[0] < 1e-4


def test_aligned_tokenizers(spark, sf0001):
    found = queries.aligned_tokenizers(spark, sf0001)
    assert found.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    # Two tokenizers' cuts of the same bytes overlap once for each token, less one for each common end.
    assert found.where("n_links <> n_a + n_b - n_groups or n_best > n_links or count_sum < n_links").isEmpty()


def test_packed_examples(spark, sf0001):
    rows = queries.packed_examples(spark, sf0001).collect()
    sizes, tokens = Counter(), Counter()
    for r in rows:
        sizes[r["sequence_id"]] += r["length"]
        tokens[r["doc_id"], r["doc_tokens"]] += r["length"]
    assert all(n == total for (_, total), n in tokens.items())
    assert max(sizes.values()) <= 4096 and all(n & (n - 1) == 0 for n in sizes.values())
