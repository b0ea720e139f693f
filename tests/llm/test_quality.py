"""Tests for quality metrics against plain Python, and for filtering against synthetic low-quality text and labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.expressions import jensen_shannon_distance
from foldwise.llm.quality import drop_low_quality, evaluate_quality
from tests.brute_force import read_records
from tests.llm.corpora import (
    FUNCTION_WORDS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

CLEAN_DOCUMENTS = [
    (100 + seed, generate_text(100 + seed, 60 + 10 * seed)) for seed in range(30)
]
# Deliberately degraded texts: all uppercase, symbol-heavy, number-heavy, and without function words.
LOW_QUALITY_DOCUMENTS = [
    (200, generate_text(200, 200).upper()),
    (201, generate_text(201, 200).replace(" ", "### ")),
    (
        202,
        " ".join(
            f"{word} {i**3}" for i, word in enumerate(generate_text(202, 200).split())
        ),
    ),
    (
        203,
        " ".join(
            word
            for word in generate_text(203, 900).split()
            if word not in FUNCTION_WORDS
        ),
    ),
]


def compute_base_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_counts_match_reference_for_edge_case_and_borderline_texts(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    borderline = [
        distinct_words,
        distinct_words[:49],
        distinct_words + ["a"] * 50,
        distinct_words + ["a"] * 51,
        ["a"] * 3,
        ["a"] * 4,
    ]
    # "plumless" and "buckeroo" are a CRC-32 collision.
    extra_texts = [
        "x y plumless x y buckeroo",
        "a b\n \na b\n \na b \na b",
        "a b c d\na b c e b c d",
        "<#> *$%& |",
    ]
    rows = EDGE_CASE_DOCUMENTS + list(
        enumerate([*map(" ".join, borderline), *extra_texts], 30)
    )
    result = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(row[:7] for row in result) == to_sorted_tuples(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_base_counts_match_reference_for_long_repetitive_text(spark):
    text = "la di da " * 150_000
    assert evaluate_quality(make_documents_df(spark, [(1, text)])).first()[
        1:7
    ] == compute_base_counts(text)


def test_drops_low_quality_documents_even_without_language_reference(spark, as_if_huge):
    extra_rows = [
        (300, LOW_QUALITY_DOCUMENTS[0][1], "rare"),
        (301, generate_text(301, 80), None),
        (302, None),
        (302, None),
    ]
    documents = make_documents_df(
        spark,
        CLEAN_DOCUMENTS + CLEAN_DOCUMENTS[:1] + LOW_QUALITY_DOCUMENTS + extra_rows,
    )
    filtered = drop_low_quality(documents)
    assert filtered.dtypes == documents.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == [
        100,
        *range(100, 130),
        301,
    ]


def test_distances_match_python_reference(spark):
    def count_character_classes(text: str) -> list[int]:
        class_counts = [
            len(re.findall(pattern, text))
            for pattern in ("[A-Z]", "[0-9]", "[.]", "#", " ", "[a-z]")
        ]
        assert sum(class_counts) == len(text)
        return class_counts

    def compute_distances(counts: list[list[int]]) -> np.ndarray:
        proportions = counts / np.sum(counts, axis=1, keepdims=True)
        reference = np.median(np.floor(proportions * 10_000 + 0.5), axis=0)
        distributions = np.stack(
            [
                proportions,
                np.broadcast_to(reference / reference.sum(), proportions.shape),
            ]
        )
        ratios = np.divide(
            distributions,
            distributions.mean(axis=0),
            out=np.ones_like(distributions),
            where=distributions > 0,
        )
        return np.sqrt((distributions * np.log2(ratios)).sum(axis=(0, 2)) / 2)

    # Many words tie on document frequency, and one long word appears in every document.
    rows = [
        (doc_id, f"{text} accordingly")
        for doc_id, text in CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS
    ]
    words_per_doc = [text.split() for _, text in rows]
    doc_freq = Counter(
        word for words in words_per_doc for word in set(words) if "." not in word
    )
    top_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:16]
    word_counts = [
        [*map(words.count, top_words), sum(word not in top_words for word in words)]
        for words in words_per_doc
    ]
    result = (
        evaluate_quality(make_documents_df(spark, rows)).orderBy("doc_id").toPandas()
    )
    assert result["word_distance"].values == pytest.approx(
        compute_distances(word_counts)
    )
    assert result["character_distance"].values == pytest.approx(
        compute_distances([count_character_classes(t) for _, t in rows])
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_job_agrees_with_labels_for_documents_passing_base_rules(spark, medium_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_records(f"{medium_tables}/labels.parquet")
    }
    result = jobs.quality_rules(spark, medium_tables).where("NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in result if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
