"""The text and vector operators applied to whole tables.

Each function takes a session and a folder of Parquet tables. Tokenizer files are
read from the folder ``tokenizers``, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.llm import (byte_bpe, decontamination, hnsw, language, licenses, packing, quality,
                           ranked_search, simhash, vector_dedup)

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    """The content of a tokenizer file; tasks get the content, not the path."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fold number from an id alone, the same on every run."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file(RANKS, tokenizers)
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return hnsw.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a third of the ids is held out from learning."""
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    scored = quality.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                              _fold("id", 3) != 1)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Language of all documents; a quarter of the ids is held out from learning."""
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    named = language.identify(_table(spark, folder, "documents"), tokenizer_file(RANKS, tokenizers),
                              _fold("doc_id", 4) != 2)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan(_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into token sequences."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers).decode())


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = decontamination.find(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
