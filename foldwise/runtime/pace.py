"""Checkpoint throttling for long-running jobs."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

# Minimum time between checkpoints, as a multiple of the last checkpoint's duration.
WORK_TO_CHECKPOINT_RATIO = 30


class CheckpointThrottle:
    """Adaptive checkpoint interval: slow steps are always saved, and fast ones less often to limit the overhead."""

    def __init__(self):
        self._next_save = time.monotonic()

    @property
    def is_due(self) -> bool:
        return time.monotonic() >= self._next_save

    @contextmanager
    def saving(self) -> Iterator[None]:
        start = time.monotonic()
        yield
        end = time.monotonic()
        self._next_save = end + WORK_TO_CHECKPOINT_RATIO * (end - start)
