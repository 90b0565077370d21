"""Queries that run the corpus operators on the tables in a data directory and summarize results per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from airshed.llm import (
    licences,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    token_files,
)
from airshed.llm.bottom_k import Similarity
from airshed.llm.corpus import read_documents, read_labels, text_or_empty
from airshed.llm.licence_templates import BASE_PHRASES
from airshed.llm.mentions import BASE_DETECTORS
from airshed.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as a string, with counts and a digest of the base-format spans."""
    kinds = [detector.kind for detector in BASE_DETECTORS]
    base_spans = F.filter("spans", lambda span: span["found_by"] == "base")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.detect_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_base_spans, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the fixed rules and the isolation forest."""
    documents = read_documents(spark, data_dir)
    assessed = quality.assess_quality(
        documents, quality.fit_quality_model(documents, read_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, licence labels and highest template coverage."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))
    return licences.scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and position within it (``slot``), using a new shard map balanced by bytes."""
    documents = read_documents(spark, data_dir)
    slot_loads = sharding.compute_slot_loads(documents)
    shard_map = sharding.ShardMapStore(
        spark, new_scratch_path(spark, "shard_maps")
    ).rebalance(slot_loads, shards)
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return sharding.assign_shards(
        documents, shard_map, slot_loads, ["doc_id", checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, data_dir: str, end_id: int = 0) -> DataFrame:
    """Return every document piece with a checksum of its token ids and its position in a training sequence."""
    pieces = packing.tokenize_and_split(read_documents(spark, data_dir), end_id)
    return packing.pack_pieces(pieces, carried=[crc32("ids").alias("ids_crc32")])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix with ``SOURCE_WEIGHTS`` cycled over the sources."""
    documents = read_documents(spark, data_dir)
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicates.find_duplicate_groups(
        read_documents(spark, data_dir), Similarity(percent)
    )


def stored_token_ids(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Write all documents to token files, then read back each one's start offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token_store")
    token_files.write_token_files(read_documents(spark, data_dir), output_dir, end_id)
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
