"""Jobs over the corpus tables of a folder, ``documents``, ``benchmark`` and ``pages``: each takes a
session and the folder, runs one operator over the whole table and reports on every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscope.llm import alignment, decontamination, jaccard, packing, pii, quality, repeats, sharding, token_counts, training_order, vector_search, warc
from habitscope.llm.binary_files import files_in
from habitscope.llm.store import new_folder
from habitscope.llm.tokenizer import id_type


def ranks_file(folder: str | None = None) -> str:
    """The file of ranks of the 50k byte-level tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pieces_file(folder: str | None = None) -> str:
    """The model of the 32k sentencepiece tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that occur earlier are cut out."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in flat token files written from the corpus."""
    end, path = 50256, new_folder(spark, "flat-files")
    places = token_counts.write_flat_files(table(spark, folder, "documents"), ranks_file(), end, path)
    found = token_counts.count_tokens(files_in(spark, path), end, id_type(ranks_file()))
    found = found.withColumn("name", F.substring_index("path", "/", -1))
    return places.join(found, ["name", "position"]).select("doc_id", "n_tokens", F.col("name").alias("file"), "start")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_evenly(table(spark, folder, "documents"), shards=16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(table(spark, folder, "documents"), size=3, percent=90)


def corpus_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and spans."""
    return pii.find_pii(table(spark, folder, "documents"))


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages of ten words or more."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.score_quality(table(spark, folder, "documents"))


def corpus_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token sequences in a shuffled order, and read them back from the first on."""
    path = new_folder(spark, "training")
    training_order.write_shards(training_order.training_order(table(spark, folder, "documents"), ranks_file(), key=2024), path)
    return training_order.read_from(spark, path)


def corpus_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 1,024 tokens, with a checksum of
    its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), ranks_file(), length=1024, separator=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives with repeated payloads stored once, and read them back."""
    path = new_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), path)
    found = warc.resolve_revisits(warc.read_archives(spark, path))
    page = lambda urn: F.regexp_extract(urn, "^<urn:page:(.*)>$", 1).cast("long")
    return found.select(page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all. Vectors are rounded down to 64ths, so that
    scores are whole numbers and ties are real ones."""
    vectors = table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(64 * x.cast("double")).cast("double")))
    vectors = vectors.select("vec_id", whole.alias("embedding"))
    return vector_search.largest_products(vectors, vectors.where(F.pmod("vec_id", F.lit(20)) == 0), k=20)


def corpus_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its token pairs are."""
    return alignment.link_statistics(table(spark, folder, "documents"), ranks_file(), pieces_file())
