"""Schedulable corpus jobs. ``documents``, ``labels`` and ``pages`` are paths to Parquet tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed import cli
from airshed.llm import (
    fixity,
    mixing,
    packing,
    personal_data,
    quality,
    queries,
    sharding,
    token_files,
    warc,
)
from airshed.llm.bottom_k import Similarity
from airshed.llm.fingerprints import (
    SKETCH_FRACTION,
    estimate_containment_in_merged,
    merge_sketches,
    sketch_documents,
)
from airshed.llm.near_duplicates import drop_near_duplicates
from airshed.registry import collect_public_functions
from airshed.workspace import new_scratch_path


def keep_good(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Filter documents using quality rules calibrated on the labels."""
    documents_df = spark.read.parquet(documents)
    return quality.filter_by_quality(
        documents_df,
        quality.fit_quality_model(documents_df, spark.read.parquet(labels)),
    )


def deduplicate(
    spark: SparkSession, documents: str, percent: int = Similarity.percent
) -> DataFrame:
    """Deduplicate the corpus, keeping one document per near-duplicate cluster."""
    return drop_near_duplicates(spark.read.parquet(documents), Similarity(percent))


def redact(spark: SparkSession, documents: str) -> DataFrame:
    """Replace personal data (PII) and secrets in the documents with placeholder tags."""
    return personal_data.redact(spark.read.parquet(documents))


def overlap(
    spark: SparkSession, documents: str, others: str, fraction: float = SKETCH_FRACTION
) -> DataFrame:
    """Estimate each document's containment in another corpus as a whole."""
    sketches, other_sketches = (
        sketch_documents(spark.read.parquet(path), fraction)
        for path in (documents, others)
    )
    return estimate_containment_in_merged(sketches, merge_sketches(other_sketches))


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    budget: float = mixing.Recipe.budget,
    max_epochs: float = mixing.Recipe.max_epochs,
) -> DataFrame:
    """Sample shards of fixed-length blocks using ``weights``, a Parquet table of ``source`` and ``weight``."""
    config = mixing.Recipe(budget, max_epochs)
    return mixing.plan_mix(
        spark.read.parquet(documents), spark.read.parquet(weights), config
    ).blocks()


def pack(
    spark: SparkSession,
    documents: str,
    end_id: int,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer: str = "",
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces_df = packing.tokenize_and_split(
        spark.read.parquet(documents), end_id, capacity, tokenizer
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces_df, capacity))


def shard(
    spark: SparkSession, documents: str, maps: str, shards: int, output: str
) -> DataFrame:
    """Rebalance the shard map stored in ``maps``, and write the sharded documents to a new directory."""
    documents_df = spark.read.parquet(documents)
    shard_map = sharding.ShardMapStore(spark, maps).rebalance(
        sharding.compute_slot_loads(documents_df), shards
    )
    sharding.write_shards(documents_df, shard_map, output)
    return spark.read.parquet(output)


def write_tokens(
    spark: SparkSession, documents: str, end_id: int, output: str, tokenizer: str = ""
) -> DataFrame:
    """Write the documents' token ids as seekable Zstandard files, and list the files written."""
    return token_files.write_token_files(
        spark.read.parquet(documents), output, end_id, tokenizer
    )


def archive(spark: SparkSession, pages: str, captured: str, output: str) -> DataFrame:
    """Write pages as WARC files with a UTC capture time (e.g. ``2025-01-31T12:00:00``), and list the records."""
    return warc.write_archive(
        spark.read.parquet(pages), output, datetime.fromisoformat(captured)
    )


def audit(spark: SparkSession, trusted: str, replica: str) -> DataFrame:
    """Verify a replica against a trusted directory of WARC files from any crawler, and list damaged records."""
    index = warc.read_or_build_index(spark, trusted)
    trees = [
        fixity.hash_replica(index, folder, new_scratch_path(spark, "trees"))
        for folder in (trusted, replica)
    ]
    return fixity.audit_records(index, *trees).filter("status != 'intact'")


COMMANDS = {
    job.__name__.replace("_", "-"): job
    for job in (
        keep_good,
        deduplicate,
        redact,
        overlap,
        mix,
        pack,
        shard,
        write_tokens,
        archive,
        audit,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job or query, and show or save the resulting DataFrame."""
    description = "Jobs that prepare a text corpus for language-model training."
    cli.run(
        cli.build_parser(
            "airshed.llm", description, COMMANDS, collect_public_functions(queries)
        ),
        argv,
    )
