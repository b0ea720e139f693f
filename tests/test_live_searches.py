"""Tests that best configs and stopping points update incrementally without rescanning stored rows. Logs are synthetic."""

import math
import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foldwise.plans.search_logs_sql import stopping_points
from foldwise.streaming import histories
from foldwise.streaming.results_sql import SEARCH_WINNERS
from foldwise.streaming.searches import stream_best_config, stream_early_stopping
from tests.awkward import make_arrow_table
from tests.comparison import assert_same_rows, run_sql

COLUMNS = {
    "search_trials": ("search_id", "trial_id", "config_no", "mee_val", "model"),
    "epoch_losses": ("trial_id", "epoch", "loss"),
}


def append_rows(tables_dir: Path, table_name: str, rows: list[tuple]) -> str:
    folder = tables_dir / f"{table_name}.parquet"
    folder.mkdir(exist_ok=True)
    table = make_arrow_table(
        table_name, [dict(zip(COLUMNS[table_name], row)) for row in rows]
    )
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(tables_dir)


@contextmanager
def unreadable(folder: Path):
    """Temporarily corrupt a table's Parquet files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in folder.rglob("*.parquet")}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"unreadable")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_rescans_trials_only_when_reruns_exhaust_shortlist(spark, tmp_path):
    def process_trials(*trials: tuple) -> tuple:
        tables_dir = append_rows(
            tmp_path, "search_trials", [(1, *trial, "NN") for trial in trials]
        )
        [row] = stream_best_config(
            spark, tables_dir, tmp_path / "out", shortlist=2
        ).collect()
        return row.n_configs, row.config_no, row.mee_val

    assert process_trials(
        *((10 + config_no, config_no, float(config_no)) for config_no in range(1, 6))
    ) == (5, 1, 1.0)
    with unreadable(tmp_path / "out/latest_trials"):
        worse_rerun = (20, 1, 9.0)
        older_attempt = (3, 5, 0.1)
        new_config = (21, 6, 3.5)
        assert process_trials(worse_rerun, older_attempt, new_config) == (6, 2, 2.0)
    assert process_trials((22, 2, None)) == (6, 3, 3.0)
    with unreadable(tmp_path / "out/latest_trials"):
        assert process_trials((23, 3, math.nan)) == (6, 6, 3.5)


def test_best_configs_match_batch_result_with_reruns_and_varying_shortlist_size(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(0)
    errors = (None, math.nan, math.inf, 0.1, 0.2, 0.3, 0.4)
    trials = [
        (rng.randrange(40), trial_id, rng.randrange(7), rng.choice(errors), "NN")
        for trial_id in range(900)
    ]
    for shortlist_size in (1, 3, 2):
        tables_dir = append_rows(tmp_path, "search_trials", rng.choices(trials, k=300))
        best_configs_df = stream_best_config(
            spark, tables_dir, tmp_path / "out", buckets=4, shortlist=shortlist_size
        )
        assert_same_rows(best_configs_df, run_sql(tables_dir, SEARCH_WINNERS))


def test_rejects_zero_shortlist_size(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one place"):
        stream_best_config(spark, str(tmp_path), shortlist=0)


def test_late_epoch_retracts_early_stop_without_reading_stored_chunks(spark, tmp_path):
    def process_epochs(*epochs: tuple) -> list[tuple]:
        tables_dir = append_rows(
            tmp_path, "epoch_losses", [(7, *epoch) for epoch in epochs]
        )
        return stream_early_stopping(
            spark, tables_dir, tmp_path / "out", patience=2
        ).collect()

    assert process_epochs((1, 0.5), (2, 0.6), (4, math.nan)) == [(7, 4, 1, 0.5)]
    with unreadable(tmp_path / "out/chunks"):
        assert process_epochs((3, 0.4), (4, math.nan), (2, 0.6)) == [(7, None, 3, 0.4)]


def test_early_stopping_matches_batch_result_for_multi_chunk_histories(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(histories, "CHUNK_EPOCHS", 4)
    rng = random.Random(0)
    epoch_ranges = {
        trial: range(rng.randrange(-2, 3), rng.randrange(3, 20)) for trial in range(60)
    }
    epochs = [
        (trial, epoch, rng.choice([None, math.inf, rng.random()]))
        for trial in epoch_ranges
        for epoch in epoch_ranges[trial]
    ]
    for batch_size in (150, 500, 60):
        tables_dir = append_rows(
            tmp_path, "epoch_losses", rng.choices(epochs, k=batch_size)
        )
        status_df = stream_early_stopping(
            spark, tables_dir, tmp_path / "out", patience=5, buckets=4
        )
        assert_same_rows(
            status_df,
            run_sql(tables_dir, stopping_points("loss", [5])).select(status_df.columns),
        )
