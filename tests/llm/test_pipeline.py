"""End-to-end tests for the five pipeline stages, with one injected case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tests.llm.test_packing import (
    compute_expected_pieces,
    assemble_contiguous_sequences,
)

PASSAGE = generate_text(800, 60)
ITEM = generate_text(801, 30)
LONG_TEXT = generate_text(802, 3000)


def write_tables(spark, data_dir, rows) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_removes_injected_cases_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (100 + seed, generate_text(100 + seed, 120)) for seed in range(12)
    ] + [(120, PASSAGE), (121, LONG_TEXT)]
    dirty_rows = [
        (130, generate_text(130, 200).replace(" ", "$$$ ")),
        (131, f"{generate_text(131, 70)}\n{PASSAGE}"),
        (132, f"{LONG_TEXT} appended"),
        (133, f"{generate_text(133, 70)} {ITEM} {generate_text(134, 70)}"),
    ]
    pieces = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS + clean_rows + dirty_rows),
    ).collect()
    valid_edge_cases = {
        row
        for row in EDGE_CASE_DOCUMENTS
        if len((row[1] or "").split()) >= 50 and row[0] != 2**63 - 1
    }
    expected = compute_expected_pieces(
        [*valid_edge_cases, *clean_rows, (131, generate_text(131, 70))], 2048
    )
    assert to_sorted_tuples(
        (*piece[:4], piece.ids) for piece in pieces
    ) == to_sorted_tuples(expected)
    assemble_contiguous_sequences(pieces, 2048)


def test_detects_benchmark_leak_from_short_first_and_last_lines(spark, tmp_path):
    first_line = generate_text(810, 4)
    last_line = generate_text(811, 5)
    item = f"{first_line}\n{generate_text(812, 20)}\nIs it so?\n{last_line}\n"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    fragments = [
        f"{first_line}\n{last_line}",
        f"{first_line}\nIs it so?\n{last_line}",
        first_line,
    ]
    rows = [
        (i, f"{generate_text(i, 30)} {fragment} {generate_text(9 + i, 30)}")
        for i, fragment in enumerate(fragments)
    ]
    decontaminated = corpus_pipeline.remove_benchmark_leaks(
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated.collect()] == [2]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(("place", "rows_left"), [(1, 15), (2, 11), (3, 16)])
def test_downstream_stages_handle_unfiltered_edge_case_documents(
    spark, tmp_path, place, rows_left
):
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result = corpus_pipeline.STAGES[place][1](
        spark, documents, write_tables(spark, tmp_path, [])
    )
    assert result.dtypes == documents.dtypes
    assert result.count() == rows_left


def test_packing_stage_handles_edge_case_documents(spark):
    pieces = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, EDGE_CASE_DOCUMENTS), ""
    ).collect()
    assert to_sorted_tuples(
        (*piece[:4], piece.ids) for piece in pieces
    ) == to_sorted_tuples(compute_expected_pieces(EDGE_CASE_DOCUMENTS, 2048))
