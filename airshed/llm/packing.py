"""Pack documents into as few training sequences as possible, splitting only those that don't fit in one.

Pieces of equal length are interchangeable, so packing is planned on the length histogram (see
``configuration_lp``), whose size doesn't grow with the corpus. Pieces of each length are then
ranked across the cluster, and a piece's rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    least,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.configuration_lp import Configuration, plan_sequences
from airshed.llm.offsets import with_running_total
from airshed.llm.tokenizing import broadcast_tokenizer, encode_documents
from airshed.llm.workers import to_record_batches, ship_library
from airshed.workspace import materialize

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_RUNS_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "run_length",
            "first_rank",
            "end_rank",
            "each",
            "first_sequence",
            "first_offset",
        ],
        pa.int64(),
    )
)


def tokenize_and_split(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, split every ``capacity`` tokens and materialize the result.

    Each piece has ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). A null or empty text yields one piece containing only ``end_id``. Every row produces its own
    pieces, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    ship_library(documents.sparkSession)
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = (
            (
                doc_id,
                piece_index,
                start,
                min(capacity, len(token_ids) - start),
                token_ids[start : start + capacity].tobytes(),
            )
            for doc_id, token_ids in encode_documents(batches, tokenizer, end_id)
            for piece_index, start in enumerate(range(0, len(token_ids), capacity))
        )
        return to_record_batches(pieces, _PIECES_SCHEMA)

    return materialize(
        documents.select("doc_id", "text").mapInArrow(
            split_into_pieces, from_arrow_schema(_PIECES_SCHEMA)
        ),
        "pieces",
        "zstd",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    carried: Sequence[Column | str] = ("ids",),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    The result also has ``doc_id``, ``piece``, ``start``, ``length`` and the ``carried`` columns.
    Sequences are numbered from 0 and filled without gaps. Duplicate pieces get distinct positions,
    and empty input yields empty output. The result is deterministic.
    """
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.groupBy(least("length", lit(capacity + 1))).count().collect()
    ):
        if not 0 < length <= capacity:
            raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
        demand[length] = count
    # Safe to broadcast: the plan's size depends on the capacity, not the number of pieces.
    runs = broadcast(
        pieces.sparkSession.createDataFrame(_build_runs_table(plan_sequences(demand)))
    )

    projected = pieces.select("doc_id", "piece", "start", "length", *carried)
    ranked = with_running_total(
        projected, "rank", "length", lit(1), ["doc_id", "piece"]
    )
    return ranked.join(
        runs, expr("length = run_length AND rank >= first_rank AND rank < end_rank")
    ).selectExpr(
        *projected.columns,
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, more) -> so_far || more) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        concatenated_ids,
    )


def _build_runs_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table from piece rank ranges to sequence positions, with one row per configuration and length."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, pieces_per_sequence in configuration:
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + pieces_per_sequence * num_sequences,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += pieces_per_sequence * num_sequences
            offset += pieces_per_sequence * length
        sequence_id += num_sequences
    return pa.Table.from_batches(to_record_batches(runs, _RUNS_SCHEMA), _RUNS_SCHEMA)
