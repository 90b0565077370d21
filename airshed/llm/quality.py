"""Quality filtering with two fixed rules, followed by an isolation forest over the rule statistics.

The forest is trained unsupervised. Labels are only used to calibrate the anomaly score threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, when, xxhash64

from airshed.llm.isolation_forest import IsolationForest
from airshed.llm.rule_statistics import (
    RULE_COUNTS,
    Counts,
    compute_rule_counts,
    compute_rule_ratios,
)
from airshed.llm.workers import ship_library
from airshed.operators.joins import split_by_keys
from airshed.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SCORE_BINS = 1000
_SAMPLE_MARGIN_ROWS = 100
_RESULT_FIELDS = {
    "base_failed": "boolean",
    "kept": "boolean",
    "anomaly_score": "double",
}
_ASSESSMENT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in (
        dict.fromkeys(RULE_COUNTS, "bigint") | _RESULT_FIELDS
    ).items()
)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its inclusive rejection threshold. Without a forest, only the fixed rules apply."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def score(self, counts: Counts) -> np.ndarray:
        """Return the anomaly score of each text, or zeros if there is no forest."""
        return (
            self.forest.score(compute_rule_ratios(counts))
            if self.forest
            else np.zeros(len(counts["n_words"]))
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit a model on the labelled documents that pass the fixed rules; ``quality`` is 1 for good and 0 for bad.

    The forest is trained on a hash-based sample of at most ``sample_rows`` of these documents, and the
    threshold minimizes misclassifications over all of them. Label rows with nulls are ignored, and an id
    with multiple labels takes the lowest. With fewer than two good documents in the sample, no forest is trained.
    """
    ship_library(documents.sparkSession)
    document_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    candidates, _ = split_by_keys(documents, document_labels, "doc_id")
    rule_counts = candidates.select(
        "doc_id", _build_assessment_column(QualityModel()).alias("counts")
    )
    labelled = materialize(
        rule_counts.join(document_labels, "doc_id"), "labelled"
    ).filter("NOT counts.base_failed")
    sample = _sample_by_hash(labelled, sample_rows, seed).toArrow()
    if sample["good"].to_numpy().sum() < 2:
        return QualityModel()
    features = compute_rule_ratios(_struct_to_counts(sample["counts"].combine_chunks()))
    model = QualityModel(IsolationForest.grow(features, seed=seed))
    return QualityModel(model.forest, _calibrate_threshold(labelled, model))


def assess_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``RULE_COUNTS``, ``base_failed``, ``kept`` and ``anomaly_score``.

    A text fails the fixed rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts)
    or more than ``MAX_REPEAT_PERCENT`` percent of its words in repeated trigrams. Rows are scored
    independently, so null ids and duplicate rows pass through. Other columns are ignored, and empty
    input yields empty output.
    """
    ship_library(documents.sparkSession)
    return documents.select(
        "doc_id", _build_assessment_column(model).alias("assessment")
    ).select("doc_id", "assessment.*")


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows kept by ``assess_quality``, with all columns and without a shuffle."""
    ship_library(documents.sparkSession)
    return documents.filter(_build_assessment_column(model)["kept"])


def _build_assessment_column(model: QualityModel) -> Column:
    @arrow_udf(_ASSESSMENT_SCHEMA)
    def assess(texts: pa.Array) -> pa.Array:
        counts = compute_rule_counts(texts)
        word_counts = counts["n_words"]
        scores = model.score(counts)
        base_failed = (word_counts < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
        )
        keep_mask = ~base_failed & (scores < model.threshold)
        return pa.StructArray.from_arrays(
            [*counts.values(), base_failed, keep_mask, scores],
            [*RULE_COUNTS, *_RESULT_FIELDS],
        )

    return assess("text")


def _sample_by_hash(labelled: DataFrame, sample_rows: int, seed: int) -> DataFrame:
    """Return up to ``sample_rows`` rows with the smallest ``doc_id`` hashes.

    A sort with a limit collects that many rows from every task. To bound this regardless of table size,
    first filter to the fraction of the hash range expected to hold a little over twice ``sample_rows``.
    """
    id_hash = xxhash64("doc_id", lit(seed))
    fraction = (2 * sample_rows + _SAMPLE_MARGIN_ROWS) / max(labelled.count(), 1)
    return (
        labelled.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "counts")
        .limit(sample_rows)
    )


def _calibrate_threshold(labelled: DataFrame, model: QualityModel) -> float:
    """Return the median of the thresholds with the fewest errors, using a histogram of ``_SCORE_BINS`` bins."""

    @arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(model.score(_struct_to_counts(counts)))

    net_gain = F.sum(when(col("good"), 1).otherwise(-1))
    gains = np.zeros(_SCORE_BINS + 1)
    for bin_index, gain in (
        labelled.groupBy(floor(score("counts") * _SCORE_BINS)).agg(net_gain).collect()
    ):
        gains[bin_index] = gain
    cumulative_gains = np.cumsum(gains)
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _struct_to_counts(counts: pa.StructArray) -> Counts:
    return {name: counts.field(name).to_numpy() for name in RULE_COUNTS}
