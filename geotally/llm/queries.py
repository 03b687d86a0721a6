"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import (
    neighbours,
    packing,
    pieces,
    ranking,
    repeats,
    secrets,
    sharding,
    simhash,
    token_counts,
    topk,
    toxicity,
    warc,
)
from geotally.session import checkpoint, shared_root
from geotally.sources.feeds import read_table


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out() -> F.Column:
    """One document in five is kept from training, chosen by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str, most_rows: int = 50_000) -> toxicity.ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents that aren't held out.

    The bound lets their labels, 16 bytes each, go to every task, so that the
    texts aren't shuffled.
    """
    labels = (read_table(spark, sf_dir, "labels").where(~held_out() & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).transform(checkpoint))
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is toxic, and whether it was kept from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, docs, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, words removed as repeats of earlier passages, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    # words end at ASCII white space only
    line = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeats.drop_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(line, 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with a checksum of each text as it arrived there."""
    sharded = sharding.shard_by_bytes(read_table(spark, sf_dir, "documents").select("doc_id", "text"), 40)
    text = F.coalesce("text", F.lit(""))
    return sharded.select("doc_id", (F.octet_length(text).cast("long") + sharding.ROW_BYTES).alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and say how each page was stored."""
    folder = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_warc(read_table(spark, sf_dir, "pages"), folder)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    found = warc.read_warc(spark, f"{folder}/records").drop("payload").transform(checkpoint)
    return warc.log_gaps(found, f"{folder}/gaps").select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def largest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five largest integer products of every fiftieth vector with all others."""
    return topk.top_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors found for every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of pieces in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, pieces.load_pieces()).select("doc_id", "n_tokens")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the exact text."""
    model = pieces.load_pieces()
    encoded = pieces.encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    return pieces.decode_texts(encoded, model).select(
        "doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, access keys and hexadecimal keys in every document: how many, where, and a digest of the places."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ledger = f"{shared_root(spark)}/secrets-{uuid.uuid4().hex}"
    number = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return secrets.scan_versions(docs, ledger).select(
        "doc_id", *map(number, ("assign", "access", "hex")), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
