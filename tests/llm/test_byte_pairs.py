"""Test byte-level BPE against tiktoken. The edge-case texts are synthetic."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from foldwise.llm import byte_pairs, jobs
from foldwise.llm.byte_pairs import Vocabulary
from foldwise.llm.kernels.words import SPLIT_PATTERN
from foldwise.llm.tokenizing import resolve_tokenizer_path
from tests.brute_force import read_records
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, to_sorted_tuples

SINGLE_BYTES = {bytes([value]): value for value in range(256)}
ALPHABETS = (
    "a",
    "ab ",
    " \n\t\x1c\x85\xa0 x",
    "0 1.'s'll",
    "=-*",
    "acgt",
    "漢字かな🙂é́ ",
)


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(
    "ranks", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, settings, monkeypatch, ranks
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 3000)
    rng = random.Random(0)
    vocabulary = Vocabulary.load(resolve_tokenizer_path(ranks))
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for alphabet in ALPHABETS * 60
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(random_texts, 100))
    reference = make_tiktoken_encoding(vocabulary)
    encoded_df = vocabulary.encode(make_documents_df(spark, rows)).withColumn(
        "decoded", vocabulary.decode("ids")
    )
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(expected)


def test_all_tokens_match_tiktoken_when_separated_or_concatenated(spark):
    vocabulary = Vocabulary.load(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    rows = list(enumerate(sep.join(tokens) for sep in ("\n", "", "\0")))
    reference = make_tiktoken_encoding(vocabulary)
    encoded = dict(vocabulary.encode(make_documents_df(spark, rows)).collect())
    assert encoded == {doc_id: reference.encode_ordinary(text) for doc_id, text in rows}


def test_preserves_ids_for_large_ranks_and_tokens_with_null_bytes(spark):
    ranks = {
        b"ab": 0xD700,
        b"cd": 0xD800,
        b"abcd": 0xF6FF,
        b"abcde": 2**20 - 1,
        b"\0\0": 300,
        b"!\0\0": 301,
    }
    rows = [(1, "abcdeabcdcdab"), (2, "!\0\0\0\0\0")]
    encoded_df = Vocabulary(SINGLE_BYTES | ranks).encode(make_documents_df(spark, rows))
    assert sorted(encoded_df.collect()) == [
        (1, [2**20 - 1, 0xF6FF, 0xD800, 0xD700]),
        (2, [301, 300, 0]),
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    vocabulary = Vocabulary(
        SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    encoded_df = vocabulary.encode(
        make_documents_df(spark, [(1, "abc"), (2, "aaa"), (3, "aaaaaaab")])
    )
    assert sorted(encoded_df.collect()) == [
        (1, [97, 256]),
        (2, [258, 97]),
        (3, [259, 258, 257]),
    ]
    assert vocabulary.encode(make_documents_df(spark, [(1, None)])).collect() == [
        (1, [])
    ]
    assert vocabulary.encode(make_documents_df(spark, [])).isEmpty()


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(255, NULL, 999, -1, 0, 195)), (NULL) AS t(ids)"
    )
    assert ids_df.select(Vocabulary(SINGLE_BYTES).decode("ids")).collect() == [
        (b"\xff\x00\xc3",),
        (None,),
    ]


def test_rejects_invalid_bpe_vocabulary(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="not the merge"):
        Vocabulary(SINGLE_BYTES | {b"abc": 256, b"ab": 257}).encode(
            make_documents_df(spark, [])
        )


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, medium_tables):
    reference = make_tiktoken_encoding(
        Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = []
    for row in read_records(f"{medium_tables}/documents.parquet"):
        ids = np.array(reference.encode_ordinary(row["text"]), "<u4")
        hashes = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *hashes))
    assert sorted(jobs.byte_pair_round_trip(spark, medium_tables).collect()) == sorted(
        expected
    )
