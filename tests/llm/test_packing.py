"""Tests that sequence packing round-trips token IDs exactly."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

from foldwise.llm import jobs
from foldwise.llm.packing import pack_documents
from foldwise.llm.tokenizing import resolve_tokenizer_path
from tests.brute_force import read_records
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, to_sorted_tuples
from tests.llm.test_token_files import BYTE_BPE, serialise_token_ids, encode_text


def compute_expected_pieces(rows, capacity: int):
    for doc_id, text in rows:
        ids = encode_text(text, BYTE_BPE, 0)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, serialise_token_ids(
                ids[start:end]
            )


def assemble_contiguous_sequences(pieces, capacity: int) -> dict:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert length <= capacity
    return sequences


def test_packs_edge_case_documents_without_losing_tokens(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (20, " a" * 499), (21, " a" * 500)]
    packing = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_BPE),
        end_id=0,
        capacity=500,
    )
    pieces = packing.pieces("ids").collect()
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        compute_expected_pieces(rows, 500)
    )
    sequences = assemble_contiguous_sequences(pieces, 500)
    assert 0 < packing.fixed_count <= packing.sequence_count == len(sequences)
    for sequence in packing.sequences().collect():
        assert sequence.ids == b"".join(
            piece.ids for piece in sequences[sequence.sequence_id]
        )
        assert sequence.doc_ids == [
            piece.doc_id for piece in sequences[sequence.sequence_id]
        ]


def test_empty_input_returns_no_sequences(spark):
    packing = jobs.pack_for_training(make_documents_df(spark, []))
    assert packing.sequence_count == packing.pieces().count() == 0


def test_job_sequence_count_is_near_optimal(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_records(f"{small_tables}/documents.parquet")
    ]
    pieces = jobs.sequence_packing(spark, small_tables).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in compute_expected_pieces(rows, 2048)
    ]
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(expected)
    assert (
        len(assemble_contiguous_sequences(pieces, 2048))
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )
