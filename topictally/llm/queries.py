"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns its whole result.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.llm.alignment import align_tokenizers
from topictally.llm.instruction_packing import pack_examples
from topictally.llm.language_model import score_texts
from topictally.llm.near_duplicates import Similarity, near_duplicates
from topictally.llm.nearest import nearest_vectors
from topictally.llm.packing import pack_documents
from topictally.llm.page_text import extract_text, learn_pages
from topictally.llm.quality import apply_rules, learn_field, score_quality
from topictally.llm.round_trip import encode_and_decode
from topictally.llm.secrets import scan_documents
from topictally.llm.token_counts import count_tokens
from topictally.llm.whitening import whiten
from topictally.sources.records import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """A stable split of documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    field = learn_field(documents, labels.where(~held_out))
    return score_quality(documents, field, held_out.alias("held_out"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one sequence."""
    return count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans as kind:start:end."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return scan_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and length counts of every document, and whether it is kept for its content."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return apply_rules(documents, learn_field(documents, labels))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), Similarity(words=2))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a language model learned from nine tenths of them."""
    held_out = F.coalesce(_remainder(10) == 0, F.lit(False))
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, learn_pages(pages))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 leading directions, uncorrelated and of variance 1."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    documents = read_table(spark, tables_dir, "documents")
    return align_tokenizers(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def packed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens with hardly any padding."""
    return pack_examples(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
