"""Block momentum (Chen and Huo, 2016), which lets model averaging converge as fast as sequential training.

Averaged weights move only as far as a single shard's, so the next epoch extrapolates by a fraction of the last update.
"""

import numpy as np


def block_momentum(num_shards: np.ndarray | float) -> np.ndarray | float:
    """Return the momentum that scales the steady-state update by the effective number of shards.

    A fractional count represents a partially filled last shard. The momentum is zero up to one shard and increases
    continuously from there, so adding one row never changes training abruptly.
    """
    full_shards, remainder = divmod(num_shards, 1)
    return 1 - (full_shards + remainder**2) / num_shards**2


def compute_next_epoch_weights(
    avg_weights: np.ndarray,
    prev_avg_weights: np.ndarray,
    training_update: np.ndarray,
    momentum: np.ndarray | float,
) -> np.ndarray:
    """Compute the starting weights of the next epoch, for a single model or one model per row.

    ``prev_avg_weights`` is the previous epoch's average, and ``training_update`` is the change from training alone.
    If that change opposes the total update, the momentum has overshot and is restarted.
    """
    total_update = avg_weights - prev_avg_weights
    is_aligned = np.sum(total_update * training_update, axis=-1, keepdims=True) > 0
    return np.where(is_aligned, avg_weights + momentum * total_update, avg_weights)
