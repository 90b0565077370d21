"""PII detection by bootstrapped extraction (Agichtein and Gravano, "Snowball", 2000), using Spark built-ins.

Identifiers in a known format are the seeds. Lexical patterns are extracted from the words around each
mention and form a bipartite graph with the distinct identifiers. A pattern is trusted for a PII kind
when most of its identifiers are of that kind. Its other identifiers are then assigned that kind and
contribute to pattern scores in the next pass. A discovered identifier is flagged wherever it occurs.
Duplicate texts add no edges to the graph, so they can't bias the scores.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    product,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from airshed.llm.corpus import bind_once, document_join_key
from airshed.llm.mentions import PII_KINDS, find_mentions
from airshed.operators.joins import join_dimension, split_by_keys
from airshed.operators.reshape import unique_column_name
from airshed.workspace import materialize, materialize_with_cleanup

_WORD = r"(?<!\p{L})\p{L}++"
_SPACING = r"[^\p{L}\p{N}]{0,4}+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. A trusted pattern needs ``min_support`` known identifiers of one kind and ``min_confidence``."""

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def find_pii_spans(
    documents: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return a materialized table of all PII mentions, with ``kind``, ``confidence`` and ``found_by``.

    ``found_by`` is ``base`` for a base format, ``format`` for any other format, or ``pattern`` for a learned pattern.
    """
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _compute_spans(documents, settings), "spans"
    )


def bootstrap_patterns(
    mentions: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the identifiers they discover, each with ``kind`` and ``confidence``."""
    normalized = mentions.withColumn("identifier", lower("value"))
    edges = normalized.select(
        "identifier", explode(_extract_context_patterns()).alias("pattern")
    ).distinct()
    seeds = (
        normalized.groupBy("identifier").agg(F.min("kind").alias("seed_kind")).dropna()
    )
    graph = materialize(
        join_dimension(edges, seeds, ["identifier"], "left"), "pattern_graph"
    )
    unlabelled_edges = graph.filter("seed_kind IS NULL").select("identifier", "pattern")
    seed_votes = graph.selectExpr(
        "pattern", "seed_kind AS kind", "1D AS confidence", "1 AS identifiers"
    )

    votes, discovered_count = seed_votes, 0
    for _ in range(max(settings.passes, 1)):
        patterns = materialize(_select_trusted_patterns(votes, settings), "patterns")
        discovered = materialize(
            _classify_identifiers(
                join_dimension(unlabelled_edges, patterns, ["pattern"])
            ),
            "discovered",
        )
        previous_count = discovered_count
        discovered_count = discovered.count()
        if discovered_count == previous_count:
            break
        new_votes = join_dimension(unlabelled_edges, discovered, ["identifier"])
        votes = seed_votes.union(
            new_votes.selectExpr("pattern", "kind", "confidence", "0 AS identifiers")
        )
    return patterns, discovered


def detect_personal_data(
    documents: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, sorted by start, then ``PII_KINDS`` order.

    A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``confidence`` and ``found_by``.
    Null and empty texts have no spans. Rows with null ids and duplicate rows are processed like any other.
    Other columns are ignored, and empty input yields empty output.
    """
    kind_rank = array_position(lit(PII_KINDS), col("kind")).alias("rank")
    sorted_spans = sort_array(
        collect_list(
            struct("start", kind_rank, "end", "kind", "confidence", "found_by")
        )
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    document_keys = documents.select(document_join_key().alias("key"))
    document_spans = document_keys.join(
        find_pii_spans(documents, settings).groupBy("key").agg(spans), "key", "left"
    )
    return document_spans.select(
        "key.doc_id", coalesce("spans", array()).alias("spans")
    )


def redact(
    documents: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each ``detect_personal_data`` span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    spans = find_pii_spans(documents, settings)
    key_col = unique_column_name(documents, "key")
    edits_col = unique_column_name(documents, "edits")
    candidates, unaffected = split_by_keys(
        documents, spans.select("key.doc_id"), "doc_id"
    )
    joined = candidates.withColumn(key_col, document_join_key()).join(
        _build_redaction_edits(spans).toDF(key_col, edits_col), key_col, "left"
    )

    def apply_edits(content: Column) -> Column:
        def render_segment(edit: Column) -> Column:
            return concat(
                substring(content, edit.kept_from + 1, edit.kept_bytes).cast("string"),
                edit.tag,
            )

        suffix = substr(content, col(edits_col)["end"] + 1).cast("string")
        return concat(
            array_join(transform(col(edits_col)["steps"], render_segment), ""), suffix
        )

    redacted_text = coalesce(bind_once(col("text").cast("binary"), apply_edits), "text")
    return (
        joined.withColumn("text", redacted_text)
        .drop(key_col, edits_col)
        .union(unaffected)
    )


def _compute_spans(documents: DataFrame, settings: BootstrapConfig) -> DataFrame:
    mentions = materialize(
        find_mentions(documents).withColumn("identifier", lower("value")), "mentions"
    )
    _, discovered = bootstrap_patterns(mentions, settings)
    location_cols = ["key", "start", "end", "byte_start", "byte_end"]
    found_by = "if(is_base, 'base', 'format') AS found_by"
    seeds = mentions.filter("kind IS NOT NULL").selectExpr(
        *location_cols, "kind", "1D AS confidence", found_by
    )
    candidates = mentions.filter("kind IS NULL").select(*location_cols, "identifier")
    pattern_matches = join_dimension(candidates, discovered, ["identifier"])
    return seeds.union(
        pattern_matches.selectExpr(
            *location_cols, "kind", "confidence", "'pattern' AS found_by"
        )
    )


def _extract_context_patterns() -> Column:
    """Extract a mention's contexts: two words before, a label such as ``tel:``, a word on each side, and two words after."""

    def extract_context(context_col: str, pattern: str) -> Column:
        extracted = regexp_extract(
            regexp_replace(lower(context_col), r"\s+", " "), pattern, 0
        )
        return nullif(extracted, lit(""))

    placeholder = lit("___")
    return array_compact(
        array(
            concat(
                extract_context("before", f"{_WORD}{_SPACING}{_WORD}{_SPACING}$"),
                placeholder,
            ),
            concat(
                extract_context("before", f"{_WORD} ?[:=#]{_SPACING}$"), placeholder
            ),
            concat(
                extract_context("before", f"{_WORD}{_SPACING}$"),
                placeholder,
                extract_context("after", f"^{_SPACING}{_WORD}"),
            ),
            concat(
                placeholder,
                extract_context("after", f"^{_SPACING}{_WORD}{_SPACING}{_WORD}"),
            ),
        )
    )


def _select_trusted_patterns(votes: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    Confidence is the weight of the pattern's top kind divided by its identifier count, with one
    added to the denominator for smoothing.
    """
    by_kind = votes.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("weight"),
        count("*").alias("support"),
        F.sum("identifiers").alias("identifiers"),
    )
    best_kind = F.max(
        when(col("kind").isNotNull(), struct("weight", "kind", "support"))
    ).alias("best")
    scored = by_kind.groupBy("pattern").agg(
        best_kind, F.sum("identifiers").alias("identifiers")
    )
    supported = scored.filter(col("best.support") >= settings.min_support)
    patterns = supported.selectExpr(
        "pattern",
        "best.kind",
        "round(best.weight / (identifiers + 1), 9) AS confidence",
    )
    return patterns.filter(col("confidence") >= settings.min_confidence)


def _classify_identifiers(evidence: DataFrame) -> DataFrame:
    """Assign each identifier its most likely kind, combining that kind's trusted pattern confidences by noisy-OR."""
    confidence = F.round(1 - product(1 - col("confidence")), 9).alias("confidence")
    by_kind = evidence.groupBy("identifier", "kind").agg(confidence)
    best_kind = by_kind.groupBy("identifier").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_kind.select("identifier", "best.kind", "best.confidence")


def _build_redaction_edits(spans: DataFrame) -> DataFrame:
    """Build each document's redaction ``steps`` (a byte range to keep and a tag to append) and its last span's ``end``."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("byte_start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = spans.withColumn(
        "kept_from", coalesce(F.max("byte_end").over(preceding_window), lit(0))
    )
    step = "struct(kept_from, byte_start - kept_from AS kept_bytes, '[' || upper(kind) || ']' AS tag)"
    steps = f"sort_array(collect_list({step}) FILTER (WHERE byte_start >= kept_from))"
    return with_offsets.groupBy("key").agg(
        expr(f"struct({steps} AS steps, max(byte_end) AS end)")
    )
