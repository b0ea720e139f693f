"""Deterministic shuffles and exact-size splits.

Rows are ordered by the MD5 digest of ``seed:id``, so the order is independent of input partitioning and task
retries. Every operator in this module requires a unique ``id`` column.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ranking import with_position
from foldwise.presets import HOLDOUT_SHARE, SEED, TRAIN_SHARE, VALIDATION_SHARE
from foldwise.runtime.workspace import Measured, checkpoint

_DIGITS_PER_PASS = 3
_MAX_FETCHED_KEYS = 16**_DIGITS_PER_PASS
_KEY_DIGITS = 32
_MAX_KEY_SENTINEL = "g"


def shuffle_key(seed: int = SEED) -> Column:
    return F.expr(f"md5(concat('{seed:d}:', id))")


def shuffled(samples: DataFrame, by: Sequence[str] = (), seed: int = SEED) -> DataFrame:
    """Add each row's ``position`` in the shuffled order of its group, and the ``group_size``."""
    return with_position(
        samples.withColumn("_key", shuffle_key(seed)), by, ["_key", "id"]
    ).drop("_key")


def three_way_split(
    samples: Measured,
    train: float = TRAIN_SHARE,
    validation: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'train' and 'val' for the given fractions of shuffled rows (rounded down), 'test' for the rest."""
    _validate_fractions(train, validation)
    return _split_by_key_range(
        samples,
        {"train": int(train * samples.rows), "val": int(validation * samples.rows)},
        "test",
        seed,
    )


def holdout(
    samples: Measured, fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'val' for the last ``fraction`` of shuffled rows (rounded up), 'train' for the rest."""
    _validate_fractions(fraction)
    return _split_by_key_range(
        samples, {"train": int(samples.rows * (1 - fraction))}, "val", seed
    )


def held_out_rows(split: DataFrame, seed: int = SEED) -> tuple[int, Column]:
    """Return the number of 'val' rows in a ``holdout`` and a predicate on ``id`` that selects them without a join."""
    row_count, min_key = (
        split.filter("split = 'val'")
        .select(F.count("*"), F.min(shuffle_key(seed)))
        .first()
    )
    return row_count, shuffle_key(seed) >= (min_key or _MAX_KEY_SENTINEL)


def holdout_by_group(
    samples: DataFrame, by: str, fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Apply an exact ``holdout`` split within each group and add ``n_train``, the group's 'train' row count."""
    _validate_fractions(fraction)
    ranked = shuffled(samples, [by], seed).withColumn(
        "n_train", F.expr(f"floor(group_size * {1 - fraction}D)")
    )
    return ranked.withColumn(
        "split", F.expr("if(position <= n_train, 'train', 'val')")
    ).drop("position", "group_size")


def with_folds(samples: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold`` by assigning the shuffled rows round-robin to folds 1 to ``num_folds``."""
    assigned = shuffled(samples, seed=seed).withColumn(
        "fold", F.expr(f"int((position - 1) % {num_folds:d} + 1)")
    )
    return assigned.drop("position", "group_size")


def _validate_fractions(*fractions: float) -> None:
    if min(fractions) < 0 or sum(fractions) > 1:
        raise ValueError(
            f"shares must not be negative or add up to more than 1, got {fractions}"
        )


def _split_by_key_range(
    samples: Measured, sizes: dict[str, int], default_split: str, seed: int
) -> DataFrame:
    """Assign splits by comparing each row's key with the boundary keys, which avoids sorting or shuffling the rows."""
    keyed = samples.frame.withColumn("_key", shuffle_key(seed))
    end_ranks = list(accumulate(sizes.values()))
    boundaries = _find_keys_at_ranks(
        keyed.select("_key"),
        samples.rows,
        [end for end in end_ranks if end < samples.rows],
    )
    cases = " ".join(
        f"WHEN _key < '{boundaries.get(end, _MAX_KEY_SENTINEL)}' THEN '{name}'"
        for name, end in zip(sizes, end_ranks)
    )
    return keyed.withColumn(
        "split", F.expr(f"CASE {cases} ELSE '{default_split}' END")
    ).drop("_key")


class _Bucket(NamedTuple):
    """A range of keys with a common prefix. ``before`` is the number of them that precede the target key."""

    prefix: str
    size: int
    before: int

    def narrow(self, histogram: list[tuple[str, int]]) -> "_Bucket":
        offset = self.before
        for prefix, size in histogram:
            if prefix.startswith(self.prefix):
                if offset < size:
                    return _Bucket(prefix, size, offset)
                offset -= size
        raise RuntimeError("the samples changed while they were being split")


def _find_keys_at_ranks(
    keys: DataFrame, count: int, places: list[int]
) -> dict[int, str]:
    """Find the keys at the zero-based sort ranks in ``places`` using radix selection.

    Each pass counts keys by a longer prefix, only within buckets that contain a target key, so it collects at most
    4096 counts per rank. A trillion rows take four passes, of which only the first two are full scans.
    """
    buckets = {rank: _Bucket("", count, rank) for rank in places}
    prefix_len = 0
    while buckets and prefix_len < _KEY_DIGITS:
        keys = keys.filter(
            F.substring("_key", 1, prefix_len).isin(
                [bucket.prefix for bucket in buckets.values()]
            )
        )
        if all(bucket.size <= _MAX_FETCHED_KEYS for bucket in buckets.values()):
            prefix_len, histogram = _KEY_DIGITS, sorted(
                (key, 1) for (key,) in keys.collect()
            )
        else:
            keys, prefix_len = (
                checkpoint(keys) if prefix_len else keys
            ), prefix_len + _DIGITS_PER_PASS
            histogram = sorted(
                keys.groupBy(F.substring("_key", 1, prefix_len)).count().collect()
            )
        buckets = {rank: bucket.narrow(histogram) for rank, bucket in buckets.items()}
    return {rank: bucket.prefix for rank, bucket in buckets.items()}
