"""Test histogram-based bin packing plans against item-by-item packing."""

import random
from collections import Counter, defaultdict

import pytest

from foldwise.llm.kernels.best_fit import Plan, plan_for_bin_count
from foldwise.llm.kernels.tree import BalancedTree


def contents(plan: Plan) -> list[list[int]]:
    bins = defaultdict(list)
    for placement in plan.placements:
        for bin_id in range(placement.first_bin, placement.first_bin + placement.bins):
            assert sum(bins[bin_id]) == placement.used_before
            bins[bin_id] += [placement.size] * placement.per_bin
    assert sorted(bins) == list(range(plan.bins))
    return [bins[bin_id] for bin_id in range(plan.bins)]


def pack_best_fit_sequentially(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def compute_min_bin_count(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sizes:
        in_new_bin = (loads + (size,) for loads in packings)
        in_existing_bin = (
            (*loads[:i], load + size, *loads[i + 1 :])
            for loads in packings
            for i, load in enumerate(loads)
        )
        packings = {
            tuple(sorted(loads))
            for loads in (*in_new_bin, *in_existing_bin)
            if max(loads) <= capacity
        }
    return min(map(len, packings))


def test_tree_matches_sorted_list_and_stays_balanced():
    tree, keys, rng = (
        BalancedTree(),
        [(value,) for value in range(0, 4000, 2)],
        random.Random(0),
    )
    for key in keys:
        tree.add(key)
    assert tree.height <= 12
    for _ in range(2500):
        search_key = (rng.randrange(4000),)
        expected = next((key for key in keys if key >= search_key), None)
        assert tree.pop_ceiling(search_key) == expected
        keys = [key for key in keys if key != expected]


def test_plan_matches_sequential_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        sizes = rng.choices(rng.sample(range(1, 70), 8), k=rng.randrange(80))
        assert contents(
            Plan(60).best_fit_decreasing(Counter(sizes))
        ) == pack_best_fit_sequentially(sizes, 60)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(2), Counter()
    for _ in range(600):
        sizes, plan = [
            rng.randint(rng.choice([1, 8, 8]), rng.choice([14, 30])) for _ in range(9)
        ], Plan(30)
        remaining = list(Counter(plan.fix_dominant_bins(Counter(sizes))).elements())
        assert sorted(sum(contents(plan), remaining)) == sorted(sizes)
        assert all(sum(items) <= 30 for items in contents(plan))
        assert plan.bins + compute_min_bin_count(
            remaining, 30
        ) == compute_min_bin_count(sizes, 30)
        fixed_bin_sizes.update(map(len, contents(plan)))
    assert set(fixed_bin_sizes) == {1, 2, 3}


def test_plan_stays_compact_for_a_trillion_items():
    histogram = {size: 10**12 // (size + 300) for size in range(1, 2049)}
    plan = Plan(2048)
    plan.best_fit_decreasing(plan.fix_dominant_bins(histogram))
    assert len(plan.placements) < 20_000
    assert plan.bins * 2048 == pytest.approx(
        sum(size * count for size, count in histogram.items()), rel=1e-4
    )


def test_isolates_oversized_item_and_balances_remaining_bins():
    loads = sorted(
        map(sum, contents(plan_for_bin_count({10_000: 1, 7: 300, 3: 100}, 5)))
    )
    assert loads[-1] == 10_000
    assert loads[:-1] == pytest.approx([600] * 4, abs=10)
