"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import groupby, product
from pathlib import Path

import pyarrow as pa
import pytest

from foldwise.llm import hashed_table, jobs
from foldwise.llm.character_model import count_character_grams, store_character_model
from foldwise.llm.kernels import lattice
from foldwise.llm.kernels.characters import NGRAM_ORDER, UNSEEN_PROBABILITY, WORD_START
from foldwise.llm.kernels.lattice import decode_spans, deobfuscate_texts
from foldwise.llm.kernels.noisy_or import STEM_CHARS, extract_distinct_terms
from foldwise.llm.selection import hash_sample
from foldwise.llm.toxicity import fit_toxicity, restore_texts, score_toxicity
from tests.brute_force import read_records
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

INSULTS = ("idiot", "loser", "worthless")
TEXTS = [
    f"{generate_text(seed, 40)} {'friend' if seed % 4 else INSULTS[seed % 3]} {generate_text(-seed, 9)}"
    for seed in range(160)
]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "ID!OT!": "idiot!",
    "i d i o t": "idiot",
    "i  d  i   o  t": "idiot",
    "a l.o.s.e.r.": "a loser.",
    "l 0 5 e r": "loser",
    "! d i o 7": "idiot",
    "1d!!!ot": "idiot",
    "iddiot": "idiot",
    "looooosssser": "loser",
    "w0rth-le$$": "worthless",
    "worthlesssss": "worthless",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "ｉｄｉｏｔ": "idiot",
}


def count_ngrams(texts: list[str]) -> Counter:
    padded = [
        f"{WORD_START}{word} "
        for text in texts
        for word in re.findall("[a-z]+", text.lower())
    ]
    return Counter(
        word[start : start + NGRAM_ORDER]
        for word in padded
        for start in range(len(word) - NGRAM_ORDER + 1)
    )


def make_character_model(spark, counts: dict):
    return store_character_model(
        spark.createDataFrame(
            pa.table({"gram": list(counts), "uses": list(counts.values())})
        )
    )


NGRAM_COUNTS = count_ngrams(TEXTS)


@cache
def gram_cost(gram: str) -> float:
    probability = UNSEEN_PROBABILITY
    for start in reversed(range(NGRAM_ORDER)):
        if next_counts := followers_of(gram[start:-1]):
            probability = (next_counts[gram[-1]] + len(next_counts) * probability) / (
                next_counts.total() + len(next_counts)
            )
    return -math.log(probability)


@cache
def followers_of(context: str) -> Counter:
    next_counts = Counter()
    for gram, count in NGRAM_COUNTS.items():
        next_counts[gram[-1]] += count * gram[:-1].endswith(context)
    return +next_counts


def find_min_cost_path_brute_force(span: str) -> tuple[float, str]:
    def score_path(path) -> tuple[float, str]:
        decoded = "".join(char for char, _ in path)
        words = "".join(" " if char in lattice.WORD_ENDS else char for char in decoded)
        model_cost = sum(
            gram_cost(gram) * count for gram, count in count_ngrams([words]).items()
        )
        return model_cost + sum(cost for _, cost in path), decoded

    candidates = [
        (
            lattice.get_substitution_candidates(char, i, len(run))
            if i < lattice.MAX_RUN_LENGTH
            else [("", lattice.PADDING_COST)]
        )
        for run in ("".join(run) for _, run in groupby(span))
        for i, char in enumerate(run)
    ]
    return min(map(score_path, product(*candidates)))


def plainly_restored(word: str) -> str:
    cost, decoded = find_min_cost_path_brute_force(word)
    return decoded if cost <= lattice.MAX_COST_PER_CHARACTER * (len(word) + 1) else word


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 4 == 0)) for seed in range(160)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int").selectExpr(
        "*", "'mine' AS text"
    )
    return fit_toxicity(
        make_documents_df(spark, [*enumerate(TEXTS), (None, None)]), labels_df
    )


@pytest.mark.parametrize("disguise", OBFUSCATION_CASES)
def test_restores_obfuscated_words(model, disguise):
    expected = OBFUSCATION_CASES[disguise]
    assert deobfuscate_texts(
        [f"The {disguise} is", "", disguise], model.characters
    ) == [f"the {expected} is", "", expected]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2024, 7 of 10",
        "friend!!! the$$$ of###",
        "9f8c2d7c6f",
        generate_text(5, 300).lower(),
    ],
)
def test_unobfuscated_text_is_unchanged(model, text):
    assert deobfuscate_texts([text], model.characters) == [text]


@pytest.mark.parametrize("copies", [1, 4, 1000])
@pytest.mark.parametrize("other", ["kidding", "kidding iddiot"])
def test_corrects_doubled_letter_regardless_of_corpus_size(spark, other, copies):
    counts = count_ngrams([*TEXTS, "idiot " * 1000, other])
    char_model = make_character_model(
        spark, {gram: copies * count for gram, count in counts.items()}
    )
    assert deobfuscate_texts(["Kidding, worthless iddiot"], char_model) == [
        "kidding, worthless idiot"
    ]


def test_doubled_letter_decoding_matches_brute_force(model):
    words = set(re.findall("[a-z]+", " ".join(TEXTS[:12]).lower()))
    spans = list(
        words | {word[: i + 1] + word[i:] for word in words for i in range(len(word))}
    )
    assert deobfuscate_texts(spans, model.characters) == list(
        map(plainly_restored, spans)
    )


@pytest.mark.parametrize("transitions", [lattice.MAX_TRANSITIONS, 10])
def test_viterbi_finds_min_cost_path(model, monkeypatch, transitions):
    monkeypatch.setattr(lattice, "MAX_TRANSITIONS", transitions)
    spans = ["1d10t", "l 0 5 e r", "fr111end", "t-h*3", "ooofff", "a", "w0rthl3sssssss"]
    for (cost, decoded), span in zip(
        decode_spans(spans, model.characters), spans, strict=True
    ):
        assert (pytest.approx(cost), decoded) == find_min_cost_path_brute_force(span)


def test_tie_breaking_is_consistent_across_batches(spark):
    char_model = make_character_model(spark, count_ngrams(["bit blt"]))
    assert {
        deobfuscate_texts([*others, "b1t"], char_model)[-1]
        for others in ([], ["b1t 1t"], list(OBFUSCATION_CASES))
    } < {"bit", "blt"}


def test_restores_insult_after_long_alphanumeric_token(model):
    long_token = "".join(random.Random(0).choices("abcdefxyz0123456789", k=100_000))
    assert deobfuscate_texts([f"{long_token} 1d10t"], model.characters)[0].endswith(
        " idiot"
    )


def test_extracts_words_stems_and_shared_stems():
    def extract_row_terms(vocabulary: pa.Array | None) -> list[tuple]:
        terms, row_indices, term_indices = extract_distinct_terms(
            ["fool fool", "", "fools, foolish foo"], vocabulary
        )
        return sorted(zip(row_indices.tolist(), terms.take(term_indices).to_pylist()))

    last_row_terms = [
        (2, term) for term in ("foo", "foo ", "foo+", "fooli", "foolish ", "fools ")
    ]
    assert extract_row_terms(None) == [(0, "foo"), (0, "fool "), *last_row_terms]
    assert extract_row_terms(pa.array(["foo+", "fool ", "other "])) == [
        (0, "fool "),
        (2, "foo+"),
    ]


def test_character_model_counts_ngrams_in_all_texts(spark, model):
    texts = [*TEXTS, "long" * 100]
    assert dict(
        count_character_grams(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    ) == count_ngrams(texts)
    restored_df = restore_texts(
        make_documents_df(spark, [(1, "You 1d10t"), (2, None)]),
        model.characters,
        "doc_id",
    )
    assert sorted(restored_df.collect()) == [(1, "you idiot"), (2, "")]


def test_decoding_is_unchanged_when_model_exceeds_partition_cache(
    spark, monkeypatch, model
):
    monkeypatch.setattr(hashed_table, "PART_BYTES", 2000)
    char_model = make_character_model(spark, NGRAM_COUNTS)
    assert 32 * len(NGRAM_COUNTS) > 2000 * hashed_table.MAX_CACHED_PARTITIONS
    rows = EDGE_CASE_DOCUMENTS + [
        (100, f"The {obfuscated} is t-h*3 fr111end 9f8c2d7c6f")
        for obfuscated in OBFUSCATION_CASES
    ]
    expected = [
        (doc_id, *deobfuscate_texts([text or ""], model.characters))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        restore_texts(make_documents_df(spark, rows), char_model, "doc_id").collect()
    ) == to_sorted_tuples(expected)


def test_scores_match_reference_implementation(spark, model):
    def compute_reference_score(text: str) -> float:
        words = {
            plainly_restored(word) for word in re.findall("[a-z0-9]+", text.lower())
        }
        stems = Counter(
            word[:end] for word in words for end in STEM_CHARS if len(word) > end
        )
        terms = {
            *(f"{word} " for word in words),
            *stems,
            *(f"{stem}+" for stem, count in stems.items() if count > 1),
        }
        return 1 - (1 - model.classifier.leak) * math.prod(
            1 - strengths.get(term, 0) for term in terms
        )

    strengths = dict(
        zip(model.classifier.terms.to_pylist(), model.classifier.strengths)
    )
    texts = [*TEXTS[:30], "you 1d10t", "l0sser and l0sers", "fr13nd"]
    scores = sorted(
        score_toxicity(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


@pytest.mark.parametrize("rows", [0, 19_999, 20_000, 90_000])
def test_hash_sample_size_is_row_count_capped_at_limit(spark, rows):
    assert hash_sample(spark.range(rows), 20_000).count() == min(rows, 20_000)


def test_obfuscated_insults_score_high_and_edge_cases_score_low(spark, model):
    toxic_docs = [
        (100, f"{generate_text(1, 30_000)} {obfuscated}")
        for obfuscated in OBFUSCATION_CASES
    ]
    scores = score_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + toxic_docs), model
    ).collect()
    expected = [
        (doc_id, doc_id == 100) for doc_id, _ in EDGE_CASE_DOCUMENTS + toxic_docs
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.score >= 0.7) for row in scores
    ) == to_sorted_tuples(expected)
    assert all(0 < row.score <= 1 for row in scores)


def test_empty_training_data_gives_neutral_score(spark):
    empty_model = fit_toxicity(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id bigint, toxic int"),
    )
    assert score_toxicity(make_documents_df(spark, []), empty_model).isEmpty()
    assert score_toxicity(
        make_documents_df(spark, [(1, "1d10t")]), empty_model
    ).collect() == [(1, 0.5)]


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, medium_tables):
    tables_dir = str(Path(medium_tables).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_records(f"{tables_dir}/labels.parquet")
    }
    rows = jobs.toxicity(spark, tables_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
