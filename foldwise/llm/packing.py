"""Pack tokenized documents into a small number of fixed-length sequences, splitting only oversized documents.

The Martello-Toth reduction first fixes the sequences that are provably part of an optimal packing, then best-fit
decreasing packs the rest. Both run on the histogram of piece lengths, so packing is solved globally and the plan
size does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.bins import assign_bins, compute_size_histogram
from foldwise.llm.corpus import map_text_batches, select_texts
from foldwise.llm.kernels.best_fit import Plan
from foldwise.llm.kernels.text import concat_ranges
from foldwise.llm.kernels.tokens import encoder_for, serialize_token_ids
from foldwise.llm.scratch import store
from foldwise.llm.tokenizing import broadcast_tokenizer
from foldwise.runtime.tasks import Batches


@dataclass(frozen=True)
class Packing:
    """A packing of ``sequence_count`` sequences, numbered from 0. The first ``fixed_count`` come from the reduction."""

    contents: DataFrame
    places: DataFrame
    sequence_count: int
    fixed_count: int

    def pieces(self, *payload: Column | str) -> DataFrame:
        """Return doc_id, piece, start, length, the ``payload`` columns, sequence_id and offset for each piece.

        The payload is ``ids`` (little-endian uint32) or expressions derived from it, evaluated before the shuffle.
        """
        pieces_df = self.contents.select(
            "piece_id", "doc_id", "piece", "start", "length", *payload
        )
        return pieces_df.join(self.places, "piece_id").drop("piece_id")

    def sequences(self) -> DataFrame:
        """Return sequence_id, ``ids``, and the pieces' ordered ``doc_ids`` and ``lengths`` for attention masks."""
        parts = F.expr(
            "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
        )
        ids_sql = (
            "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
        )
        grouped = self.pieces("ids").groupBy("sequence_id").agg(parts)
        return grouped.selectExpr(
            "sequence_id", ids_sql, "parts.doc_id AS doc_ids", "parts.length AS lengths"
        )


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048
) -> Packing:
    """Encode each ``text`` with the ``tokenizer`` file, append ``end_id``, and pack into ``capacity``-token sequences.

    Only documents longer than the capacity are split: the first piece holds the remainder and the rest are full. A
    null or empty text becomes one piece containing only the end id. Rows with a null or duplicate ``doc_id`` are still
    packed, and pieces of equal length are assigned in id order. Other columns are not read. Empty input produces no
    sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            ids, token_counts = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            length = np.minimum(end, capacity)
            columns = {
                "piece": piece_indices.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    **columns,
                    "ids": serialize_token_ids(ids, length),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    pieces = map_text_batches(
        select_texts(documents, "bigint(doc_id) AS doc_id"), tokenize_and_split, schema
    )
    contents = store(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    ).frame
    items = contents.selectExpr("length AS size", "doc_id", "piece", "piece_id")
    plan = Plan(capacity)
    remaining = plan.fix_dominant_bins(compute_size_histogram(items))
    fixed_count = plan.bins
    assignments = assign_bins(
        items, ["doc_id", "piece", "piece_id"], plan.best_fit_decreasing(remaining)
    )
    return Packing(
        contents,
        assignments.selectExpr("piece_id", "bin AS sequence_id", "offset"),
        plan.bins,
        fixed_count,
    )
