"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.llm import (
    embedding_dedup,
    html_extraction,
    licenses,
    mixing,
    packing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    token_counts,
    top_k,
)
from firstlook.llm.batches import map_column
from firstlook.lookups import LookupTable, null_safe_left_join
from firstlook.operators.ranking import with_global_row_number
from firstlook.partitioning import spread
from firstlook.queries.datasets import table_path
from firstlook.scratch import new_scratch_path
from firstlook.sources.tables import read_parquet

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
NUM_SHARDS = 16
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIX_SHARE, MAX_REPEATS = 1.0, 3
SEQUENCE_TOKENS, END_ID = 1024, 2


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a DataFrame if its input files are too small to give every core a task."""
    return spread(df, key, bytes_per_core=4 * 2**20)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full Parquet table from the data directory."""
    return read_parquet(spark, table_path(data_dir, table_name))


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources in code point order, with nulls last."""
    ranked = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return ranked.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))


def is_held_out() -> Column:
    """Return a non-null flag for documents in the 20% holdout set, which is never trained on."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read(spark, data_dir, "documents"), labels)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Encode each row with SentencePiece and return ``(doc_id, n_tokens, ids, round_trip)``."""
    encoded = sentence_pieces.encode(docs, PIECE_MODEL, keep=["doc_id"])
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the data mix, with its source's size and target."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = mixing.mix_sources(docs, build_cyclic_weights(docs), MIX_SHARE, MAX_REPEATS)
    sizes = mix.sizes.withColumnRenamed("key", "doc_id")
    mix_stats = mix.rows.groupBy(
        "doc_id", "source", F.col("doc_size").alias("size")
    ).agg(
        (F.max("epoch") + 1).alias("copies"),
        F.sum(F.octet_length("text")).alias("mixed_bytes"),
    )
    doc_stats = null_safe_left_join(sizes, mix_stats, sizes.columns).fillna(
        0, ["copies", "mixed_bytes"]
    )
    targets = LookupTable(mix.targets, ["source"], F.col("documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return targets.attach(doc_stats, F.col("doc_id")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "mixed_bytes",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = repartition_if_small(read(spark, data_dir, "documents"))
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
cut AS (
  SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()))::INT
            AS shard
  FROM sized)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and checksum in 16 contiguous shards of similar byte size.

    Shards are written to a new shared scratch directory. Sizes and checksums are computed from the
    written data.
    """
    sharded = sharding.assign_shards(read(spark, data_dir, "documents"), NUM_SHARDS)
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(sharded, output_dir)
    written = spark.read.schema(sharded.schema).parquet(output_dir)
    size = sharding.stored_bytes(F.col("text")).alias("size")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return written.select(
        "doc_id", size, checksum, strategy, "shard", "slot", grown_shard
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, duplicate group and keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.9
    )


NEAREST_VECTORS_SQL = """
WITH steps AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
  FROM steps q JOIN steps v ON q.vec_id <> v.vec_id
  WHERE q.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector, ranked by quantised inner product."""
    vector = top_k.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_documents(repartition_if_small(read(spark, data_dir, "documents")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families, their strictest terms and the matched paragraphs."""
    docs = read(spark, data_dir, "documents")
    model = licenses.fit_license_model(docs)
    scanned = licenses.scan_licenses(repartition_if_small(docs), model, keep=["doc_id"])
    return scanned.select("doc_id", "licenses", "terms", "findings")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those over ``TOKEN_LIMIT``."""
    docs = repartition_if_small(read(spark, data_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counts = token_counts.count_tokens(
        docs.select("doc_id", n_bytes, "text"),
        BYTE_TOKENIZER,
        keep=["doc_id", "n_bytes"],
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, along with its length and container path."""
    pages = repartition_if_small(read(spark, data_dir, "pages"), "page_id")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = html_extraction.extract_main_text(pages)
    return extracted.select("page_id", "url", "text", n_chars, "path")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = repartition_if_small(read(spark, data_dir, "documents"))
    model = train_quality_model(spark, data_dir)
    scored = quality.score_quality(docs, model, QUALITY_THRESHOLD, keep=["doc_id"])
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = repartition_if_small(read(spark, data_dir, "documents"))
    packed = packing.pack_documents(docs, BYTE_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    pieces = packed.sequences.select("sequence_id", "ids", F.inline("pieces"))
    id_type = packed.id_type
    bytes_per_id = packed.id_type.itemsize
    token_ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )

    def compute_checksums(slices: pa.Array) -> list[list[int]]:
        arrays = (np.frombuffer(ids, id_type) for ids in slices.to_pylist())
        return [[zlib.crc32(ids.astype("<u4")) for ids in arrays]]

    piece_cols = ["doc_id", "piece", "start", "length"]
    position_cols = ["sequence_id", "offset"]
    checksums = map_column(
        pieces,
        token_ids,
        [*piece_cols, *position_cols],
        "ids_crc32 long",
        lambda: compute_checksums,
    )
    return checksums.select(*piece_cols, "ids_crc32", *position_cols)
