"""Tests that the encoder matches the reference tokenizer and that token files round-trip exactly."""

import io
import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import jobs
from foldwise.llm.kernels import tokens
from foldwise.llm.kernels.planes import PlaneLayout, PlaneReader, PlaneWriter
from foldwise.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from foldwise.llm.tokenizing import resolve_tokenizer_path
from tests.brute_force import read_records
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　́.,!$'<|aZ1éΣİ漢🙂",
    "  ",
    ".\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_text(text: str | None, name: str, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def serialise_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_encodes_like(encoder: tokens.Encoder, texts: list[str]):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:], 1)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [
        chunk.tolist() for chunk in np.split(ids, lengths.cumsum()[:-1])
    ] == expected


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_chunked_encoding_matches_tokenizer(name):
    encoder = tokens.Encoder(Path(resolve_tokenizer_path(name)).read_text())
    assert encoder.can_cut

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check_encoding(texts):
        assert_encodes_like(encoder, texts)

    check_encoding()


def test_encoder_matches_tokenizer_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 4000)
    encoder = tokens.Encoder(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    for seed in range(30):
        assert_encodes_like(encoder, [generate_text(seed, 100)])
    assert len(encoder.stretches) < 300


def test_unrecognised_tokenizer_config_disables_chunking():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.Encoder(json.dumps(config))
    assert not encoder.can_cut
    assert_encodes_like(encoder, [generate_text(0, 50), ""])


def serialise_plane_file(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    writer = PlaneWriter(io.BytesIO(), layout)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return writer.stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 100, 1003])
def test_plane_file_supports_range_reads(plane_bits, count):
    ids = np.random.default_rng(count).integers(2**32, size=count, dtype=np.uint32)
    reader = PlaneReader(
        pa.BufferReader(serialise_plane_file(ids, PlaneLayout(100, plane_bits)))
    )
    for start, end in [
        (0, count),
        (count // 2, count),
        (count // 3, count // 2),
        (count, count),
    ]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_zero_planes_take_negligible_space_and_corruption_is_detected():
    content = serialise_plane_file(
        np.random.default_rng(0).integers(2**12, size=50_000, dtype=np.uint32),
        PlaneLayout(2**14, 1),
    )
    assert len(content) < 1.05 * 50_000 * 12 / 8
    # Deliberately corrupt the file, first by truncating it and then by flipping a bit.
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            pa.BufferReader(content[:99] + bytes([content[99] ^ 1]) + content[100:])
        ).read(0, 1)


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path):
    output_dir = str(tmp_path / "a corpus")
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    write_token_files(
        documents, output_dir, resolve_tokenizer_path(WORD_BPE), 1, PlaneLayout(1000, 1)
    )
    Path(output_dir, "ids", "00000000-lost.planes").write_bytes(
        b"what a lost task left behind"
    )
    rows = (
        read_token_files(read_token_index(spark, output_dir), output_dir)
        .orderBy("start")
        .collect()
    )
    expected = [
        (doc_id, serialise_token_ids(encode_text(text, WORD_BPE, 1)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples((row.doc_id, row.ids) for row in rows) == to_sorted_tuples(
        expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents, output_dir, resolve_tokenizer_path(WORD_BPE), 1)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 1
    )
    assert read_token_files(
        read_token_index(spark, str(tmp_path)), str(tmp_path)
    ).isEmpty()


def test_job_checksums_match_tokenizer_output(spark, small_tables):
    expected, start = [], 0
    for row in sorted(
        read_records(f"{small_tables}/documents.parquet"), key=lambda row: row["doc_id"]
    ):
        ids = encode_text(row["text"], WORD_BPE, 1)
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(serialise_token_ids(ids)))
        )
        start += len(ids)
    assert sorted(jobs.token_files(spark, small_tables).collect()) == expected
