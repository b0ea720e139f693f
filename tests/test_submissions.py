"""Tests for exports from raw files with any number of columns, and for the merged submission file."""

import json
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from foldwise.plans import scoring
from foldwise.runtime import files as runtime_files
from foldwise.sources import files


def test_predictions_are_independent_of_arrow_batch_size(
    spark, settings, awkward_tables
):
    expected = sorted(scoring.batch_predict(spark, awkward_tables).collect())
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert sorted(scoring.batch_predict(spark, awkward_tables).collect()) == expected


@pytest.mark.parametrize(
    "capability", [runtime_files.CONCAT_CAPABILITY, "none"], ids=["joined", "streamed"]
)
def test_failed_export_preserves_existing_file(
    spark, tmp_path, monkeypatch, capability
):
    def write_parts(parts_uri: str, last_part_readable: bool) -> list[str]:
        parts_dir = Path(urlparse(parts_uri).path)
        (parts_dir / "unreadable").mkdir(parents=True)
        for name, text in {
            "a": "new ",
            "empty": "",
            "b": "lines",
            "unreadable/c": "?",
        }.items():
            (parts_dir / name).write_text(text)
        return ["a", "empty", "b" if last_part_readable else "unreadable"]

    monkeypatch.setattr(runtime_files, "CONCAT_CAPABILITY", capability)
    export_path = tmp_path / "export.csv"
    export_path.write_text("old lines")
    with pytest.raises(Exception, match="unreadable"):
        runtime_files.write_merged_file(
            spark, str(export_path), lambda parts_uri: write_parts(parts_uri, False)
        )
    assert export_path.read_text() == "old lines"
    runtime_files.write_merged_file(
        spark, str(export_path), lambda parts_uri: write_parts(parts_uri, True)
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "export.csv": "new lines"
    }
