"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from airshed.llm import mixing, near_duplicates, packing, personal_data, quality
from airshed.llm.corpus import DOCUMENTS_SCHEMA, read_documents, read_labels
from airshed.llm.queries import SOURCE_WEIGHTS
from airshed.workspace import materialize

END_OF_DOCUMENT = 0


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality rules calibrated on the labels in ``sf_dir``. Null and empty texts are rejected.

    Duplicate rows get the same result, nulls in other columns are ignored, and extra columns are dropped.
    """
    docs = docs.select(*DOCUMENTS_SCHEMA)
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents connected by a five-word shingle similarity of at least 0.8.

    Texts without words are kept, identical rows are deduplicated, and extra columns are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and secrets with placeholder tags, and recompute ``n_chars``.

    All rows are kept, and null texts retain their original count. Extra columns are dropped.
    """
    redacted_df = personal_data.redact(docs.select(*DOCUMENTS_SCHEMA))
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to approximate the target weight of each source.

    Null is treated as its own source and duplicate rows count once. Texts without words and extra columns are dropped.
    """
    docs = docs.select(*DOCUMENTS_SCHEMA)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces with their token ``ids`` and sequence positions.

    Null texts are treated as empty. ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    pieces = packing.tokenize_and_split(docs, END_OF_DOCUMENT)
    return packing.pack_pieces(pieces, carried=[crc32("ids").alias("ids_crc32"), "ids"])


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet. Empty input gives empty output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
