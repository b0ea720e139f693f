"""Tests that compare the segmented store's factorisation with least squares on the latest record for each id."""

import numpy as np
import pyarrow as pa
import pytest

from foldwise.kernels.arrow import to_vector_array
from foldwise.streaming import segments
from foldwise.streaming.segments import SegmentedSampleStore
from tests import brute_force


class SampleBatchFeeder:
    """Upserts batches of random samples into a store and tracks the latest record per id for comparison."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.store = SegmentedSampleStore(spark, str(folder), segment_rows=50)
        self.latest = {}

    def add(self, batch_no: int, ids, line_id: int, size: float = 1.0) -> None:
        values = size * np.random.default_rng(line_id).normal(size=(len(ids), 5))
        vectors = {
            "features": to_vector_array(values[:, :3]),
            "targets": to_vector_array(values[:, 3:]),
        }
        batch = pa.table(
            {
                "id": np.array(ids, np.int64),
                "line_id": np.full(len(ids), line_id),
                **vectors,
            }
        )
        self.store.add(self.spark.createDataFrame(batch), batch_no)
        for sample_id, row in zip(ids, values):
            self.latest[sample_id] = max(
                self.latest.get(sample_id, ()), (line_id, *row)
            )

    def assert_fits(self) -> None:
        rows = np.array(list(self.latest.values()))
        factor = self.store.factor()
        design_matrix = np.column_stack(
            [brute_force.standardise(rows[:, 1:4], rows[:, 1:4]), np.ones(len(rows))]
        )
        assert factor.rows == len(rows)
        assert factor.solve() == pytest.approx(
            np.linalg.lstsq(design_matrix, rows[:, 4:])[0], abs=1e-10
        )


def test_inserts_factorise_only_new_rows_and_updates_only_affected_segment(
    spark, tmp_path
):
    def count_factorised_rows(batch_no: int) -> int:
        return sum(
            record["rows"]
            for record in brute_force.read_records(
                tmp_path / f"factors/batch_no={batch_no}"
            )
        )

    feeder = SampleBatchFeeder(spark, tmp_path)
    feeder.add(0, range(0, 1000, 2), line_id=1)
    feeder.add(1, range(1, 1000, 10), line_id=2)
    feeder.add(2, [400], line_id=3)
    assert (count_factorised_rows(0), count_factorised_rows(1)) == (500, 100)
    assert count_factorised_rows(2) < 60
    feeder.assert_fits()


@pytest.mark.parametrize("named", [segments.NAMED_SEGMENTS, 0])
def test_emptied_segments_stale_records_and_replayed_batches_do_not_affect_fit(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(segments, "NAMED_SEGMENTS", named)
    feeder = SampleBatchFeeder(spark, tmp_path)
    feeder.add(0, range(100), line_id=1)
    feeder.add(1, [7, 2**40], line_id=2, size=1e100)
    feeder.add(2, [7, 2**40], line_id=9)
    feeder.add(3, [7, 8], line_id=5)
    feeder.add(3, [7, 8], line_id=5)
    feeder.assert_fits()


def test_factor_is_none_until_samples_are_added(spark, tmp_path):
    feeder = SampleBatchFeeder(spark, tmp_path)
    feeder.add(0, [], line_id=1)
    assert feeder.store.factor() is None
    feeder.add(1, range(9), line_id=2)
    feeder.assert_fits()
