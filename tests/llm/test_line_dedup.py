"""Tests for the edit-distance join against brute-force Levenshtein, and for line deduplication on handwritten cases."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from foldwise.llm import edit_join, jobs
from foldwise.llm.expressions import banded_edit_distance
from foldwise.llm.line_dedup import (
    MIN_COMMON_DOCUMENTS,
    MIN_CHARS,
    dedup_lines,
    drop_repeated_lines,
)
from foldwise.llm.scratch import scratch_tables
from tests.brute_force import read_records
from tests.events import logged_events
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

BOILERPLATE_LINE = "Subscribe to our newsletter today"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(line: str, rng: random.Random, n_edits: int) -> str:
    """Return the line with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_banded_edit_distance_matches_levenshtein_up_to_limit(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("ab🙂", k=rng.choice([0, 1, 2, 5, 9, 80])))
        for _ in range(1500)
    ]
    pairs = spark.createDataFrame(
        [(line, add_typos(line, rng, rng.randint(0, 7))) for line in lines], ["a", "b"]
    )
    limits = (0, 2, 5)
    for a, b, *actual in pairs.select(
        "*", *(banded_edit_distance(pairs.a, pairs.b, k) for k in limits)
    ).collect():
        assert actual == [min(edit_distance(a, b), limit + 1) for limit in limits], (
            a,
            b,
        )


@pytest.mark.parametrize(
    ("max_edits", "bucket_limit"), [(2, 5), (3, edit_join.BUCKET_LIMIT)]
)
def test_join_finds_all_similar_pairs_in_oversized_buckets(
    spark, monkeypatch, max_edits, bucket_limit
):
    monkeypatch.setattr(edit_join, "BUCKET_LIMIT", bucket_limit)
    rng = random.Random(max_edits)
    originals = [generate_text(length, 20)[:length] for length in (3, 16, 33, 64)]
    lines = sorted(
        {
            add_typos(line, rng, rng.randint(0, 4))
            for line in originals
            for _ in range(35)
        }
    )
    pairs = (
        (a, b) for a, b in combinations(lines, 2) if abs(len(a) - len(b)) <= max_edits
    )
    expected = [
        (a, b, edits) for a, b in pairs if (edits := edit_distance(a, b)) <= max_edits
    ]
    with scratch_tables(spark) as scratch:
        lines_df = spark.createDataFrame(list(enumerate(lines)), ["line_id", "line"])
        actual = edit_join.find_similar_lines(lines_df, max_edits, scratch).collect()
    assert (
        sorted((lines[min(a, b)], lines[max(a, b)], edits) for a, b, edits in actual)
        == expected
    )


def test_templated_lines_are_connected_by_far_fewer_edges_than_similar_pairs(spark):
    rng = random.Random(5)
    values = {"", *map(str, range(500))}
    values |= {"".join(rng.choices("klmnop", k=8)) for _ in range(20)}
    values |= {
        add_typos(value, rng, rng.randint(1, 3))
        for value in sorted(values)
        if len(value) == 8
    }
    values = sorted(values)
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if edit_distance(values[a], values[b]) <= 2
    }
    lines = [f"{BOILERPLATE_LINE}, issue {value}." for value in values]
    lines_df = spark.createDataFrame(list(enumerate(lines)), ["line_id", "line"])
    with scratch_tables(spark) as scratch:
        actual = {
            row[:2]
            for row in edit_join.find_similar_lines(lines_df, 2, scratch).collect()
        }
    assert actual < similar_pairs
    assert len(actual) < len(similar_pairs) / 3
    actual_components, expected_components = (
        find_connected_components(range(len(values)), lambda *pair: pair in edges)
        for edges in (actual, similar_pairs)
    )
    assert actual_components == expected_components


DISTANT_FIELD_TEMPLATES = [
    "{} readers have so far found this review of the product useful, out of {}",
    "{} readers have so far found {} reviews of this product to be useful to them",
]


def make_templated_lines_df(spark, template: str, count: int):
    rng = random.Random(count)
    lines = {
        template.format(*(rng.randrange(10 ** rng.randint(2, 4)) for _ in "ab"))
        for _ in range(count)
    }
    return spark.createDataFrame(list(enumerate(sorted(lines))), ["line_id", "line"])


@pytest.mark.parametrize("template", DISTANT_FIELD_TEMPLATES)
def test_components_match_brute_force_for_template_with_distant_fields(
    spark, monkeypatch, template
):
    monkeypatch.setattr(edit_join, "BUCKET_LIMIT", 100)
    lines_df = make_templated_lines_df(spark, template, 800)
    pairs_df = lines_df.toDF("a", "one").join(
        lines_df.toDF("b", "other"), F.expr("a < b AND levenshtein(one, other, 2) >= 0")
    )
    with scratch_tables(spark) as scratch:
        edge_dfs = (edit_join.find_similar_lines(lines_df, 2, scratch), pairs_df)
        actual, expected = ({(row.a, row.b) for row in df.collect()} for df in edge_dfs)
    actual_components, expected_components = (
        find_connected_components(range(800), lambda *pair: pair in edges)
        for edges in (actual, expected)
    )
    assert actual <= expected and actual_components == expected_components


def test_shuffle_size_scales_linearly_for_template_with_distant_fields(spark, tmp_path):
    """The number of similar pairs grows superlinearly until each line has one edge per masked variant."""

    def measure_shuffle_bytes(count: int) -> int:
        lines_df = make_templated_lines_df(
            spark, DISTANT_FIELD_TEMPLATES[0], count
        ).withColumn("parities", F.lit(0))
        with logged_events(spark, tmp_path) as events, scratch_tables(spark) as scratch:
            assert (
                edit_join.generate_candidate_pairs(lines_df, 2, scratch).count()
                < 20 * count
            )
        return events.shuffled_bytes

    assert measure_shuffle_bytes(8000) < 2.5 * measure_shuffle_bytes(4000)


def test_keeps_first_line_of_each_duplicate_group(spark):
    long_line = generate_text(50, 3000)
    cases = [
        (
            21,
            f"Yes.\n{BOILERPLATE_LINE}\nYes.\n{BOILERPLATE_LINE}!\n",
            f"Yes.\n{BOILERPLATE_LINE}\nYes.\n",
        ),
        (22, f"  {BOILERPLATE_LINE} \n{long_line}\nYes.", f"{long_line}\nYes."),
        (
            23,
            f"{BOILERPLATE_LINE}!!!\n{BOILERPLATE_LINE} or tomorrow",
            f"{BOILERPLATE_LINE} or tomorrow",
        ),
        (24, f"X{long_line}X", ""),
        (None, f"{BOILERPLATE_LINE}\r\n\nNo.", "\nNo."),
    ]
    rows = EDGE_CASE_DOCUMENTS + [case[:2] for case in cases]
    expected = [
        (doc_id, "" if doc_id == 2**63 - 1 else text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    result = dedup_lines(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(
        expected + [case[::2] for case in cases]
    )
    removed = {
        row.doc_id: [(line.line_no, line.kept_in) for line in row.removed]
        for row in result
        if row.removed
    }
    assert removed == {
        21: [(3, 21)],
        22: [(0, 21)],
        23: [(0, 21)],
        24: [(0, 22)],
        None: [(0, 21)],
    } | {2**63 - 1: [(0, -(2**63))]}


def test_short_lines_are_removed_only_if_common_or_in_duplicate_documents(spark):
    unique_lines = [generate_text(seed, 12) for seed in range(MIN_COMMON_DOCUMENTS + 1)]
    # "Read more" just meets the document frequency threshold. "Yes." is one short, as repeats within a document don't count.
    cases = [
        (
            0,
            f"Read more\n{unique_lines[0]}\nRead more",
            f"Read more\n{unique_lines[0]}",
        ),
        *(
            (
                n,
                f"Yes.\n\t\n{unique_lines[n]}\n Read more \nYes.",
                f"Yes.\n\t\n{unique_lines[n]}\nYes.",
            )
            for n in range(1, MIN_COMMON_DOCUMENTS)
        ),
        (
            50,
            f"Read more!\n\t\n{unique_lines[-1]}\nBye.",
            f"Read more!\n\t\n{unique_lines[-1]}\nBye.",
        ),
        (51, f"Read more!\n\t\n{unique_lines[-1]}\nBye.", "\t"),
        *2 * [(52, "Roses\nare red", "Roses\nare red")],
        (None, "Roses\nare red", ""),
    ]
    result = dedup_lines(
        make_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(
        case[::2] for case in cases
    )
    removed = {
        row.doc_id: [(line.line_no, line.kept_in) for line in row.removed]
        for row in result
    }
    assert (removed[1], removed[51]) == ([(3, 0)], [(0, 50), (2, 50), (3, 50)])


def test_drop_repeated_lines_preserves_schema_and_drops_emptied_documents(spark):
    documents = make_documents_df(
        spark,
        [
            (1, BOILERPLATE_LINE),
            (2, f"{BOILERPLATE_LINE}\n "),
            (3, f"{BOILERPLATE_LINE}\nMine."),
            (4, None),
            (5, ""),
        ],
    )
    cleaned = drop_repeated_lines(documents)
    assert cleaned.dtypes == documents.dtypes
    expected = [
        (1, BOILERPLATE_LINE, len(BOILERPLATE_LINE)),
        (3, "Mine.", 5),
        (4, None, None),
        (5, "", 0),
    ]
    assert (
        sorted(
            cleaned.filter(F.col("removed") == "mine")
            .select("doc_id", "text", "n_chars")
            .collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_job_deduplicates_long_lines(spark, small_tables):
    def get_long_lines(rows) -> list[str]:
        return [
            line for row in rows for line in row["text"].split("\n") if len(line) >= 20
        ]

    before = set(get_long_lines(read_records(f"{small_tables}/documents.parquet")))
    after = get_long_lines(jobs.line_dedup(spark, small_tables).collect())
    assert len(after) == len(set(after))
    for removed in before - set(after):
        candidates = (
            line
            for line in before - {removed}
            if line[:8] == removed[:8] or line[-8:] == removed[-8:]
        )
        assert any(edit_distance(removed, line) <= 2 for line in candidates)


def deduplicate_sequentially(rows: list[tuple[int, str]]) -> list[tuple[int, str, int]]:
    """Group similar lines by comparing all pairs, then remove duplicate lines one document at a time."""
    doc_freq = Counter(
        line for _, text in rows for line in {raw.strip() for raw in text.split("\n")}
    )
    long_lines = [line for line in doc_freq if len(line) >= MIN_CHARS]
    components = find_connected_components(
        long_lines, lambda a, b: abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= 2
    )
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        raw_lines, common, rare = text.split("\n"), set(), set()
        lines = {
            line_no: raw.strip() for line_no, raw in enumerate(raw_lines) if raw.strip()
        }
        for line_no, line in lines.items():
            if line in seen and (line in components or doc_freq[line] > 1):
                (
                    common
                    if line in components or doc_freq[line] >= MIN_COMMON_DOCUMENTS
                    else rare
                ).add(line_no)
            seen |= components.get(line, {line})
        removed = set(lines) if common | rare == set(lines) else common
        retained_lines = [
            raw for line_no, raw in enumerate(raw_lines) if line_no not in removed
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed)))
    return results


def test_job_matches_sequential_deduplication(spark, tmp_path):
    rng = random.Random(4)
    originals = [generate_text(seed, 20)[: rng.randint(18, 45)] for seed in range(50)]
    line_pool = [add_typos(line, rng, rng.randint(0, 3)) for line in originals * 3]
    line_pool += [
        *["Yes.", " Yes. ", ""] * 6,
        *(f"No {number}." for number in range(15)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 7))) for _ in range(70)]
    rows = list(zip(rng.sample(range(-500, 500), 85), texts + texts[:15]))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.line_dedup(spark, str(tmp_path)).select("doc_id", "text", "n_removed")
    assert sorted(result.collect()) == deduplicate_sequentially(rows)


@pytest.mark.parametrize("size", [100, 1000])
def test_short_line_frequency_threshold_scales_with_corpus_size(spark, size):
    text_expr = "id || if(id % 25 = 0, '\\n}', '') || if(id % 5 = 0, '\\nRead more', '') AS text"
    result = dedup_lines(
        spark.range(size).selectExpr("id AS doc_id", text_expr), common_share=0.1
    ).collect()
    line_counts = Counter(line for row in result for line in row.text.splitlines())
    assert (line_counts["}"], line_counts["Read more"]) == (size // 25, 1)


def test_line_in_every_document_does_not_cause_shuffle_skew(
    spark, tiny_partitions, tmp_path
):
    text_expr = f"'{BOILERPLATE_LINE}' || if(id % 10 = 9, string(id % 100), '') AS text"
    with logged_events(spark, tmp_path) as events:
        cleaned = dedup_lines(spark.range(20_000).selectExpr("id AS doc_id", text_expr))
        assert cleaned.filter("n_removed = 0").select("doc_id").collect() == [(0,)]
    assert events.most_rows_shuffled_to_a_task < 15_000
