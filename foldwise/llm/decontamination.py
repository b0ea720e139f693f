"""Detect documents that contain benchmark items, so that a model is not evaluated on its training data.

Item-length windows slide over each document. Their SimHash fingerprints are looked up in a multi-index that returns
every item within the Hamming radius, and candidates are verified by the weighted Jaccard similarity of their shingles.
The benchmark is broadcast in blocks of bounded size to avoid shuffling the corpus. With multiple blocks, a prefilter
pass first selects the texts that share enough shingles with any item, and only those are searched against each block.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import (
    KEY_COLUMN_DDL,
    ROW_KEY_SQL,
    map_text_batches,
    select_texts,
    drop_rows_by_key,
)
from foldwise.llm.hashed_table import HashedTable
from foldwise.llm.kernels.leaks import (
    BenchmarkIndex,
    LeakRules,
    Words,
    compute_item_weights,
    flag_leak_candidates,
)
from foldwise.llm.line_dedup import MIN_CHARS
from foldwise.llm.scratch import scratch_tables, store
from foldwise.runtime.tasks import Batches
from foldwise.runtime.workspace import checkpoint_with_stats

BLOCK_BYTES = 8 * 2**20
BLOCK_ITEMS = 25_000
MIN_LINE_WORDS = 10

_LEAK_SCHEMA = "item_id bigint, first_word bigint, n_words bigint, distance bigint, similarity double"
_LEAK_ARROW_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row for each document (doc_id, text) and ``benchmark`` item (item_id, text) found in it.

    The columns are doc_id, item_id, the best window's first_word (0-based), n_words, Hamming distance and similarity,
    and the document's ``key``. Ties go to the earliest window. Words are runs of letters and digits, and matching
    ignores case, punctuation and line breaks. In scripts without spaces, each character is a word.

    Null or empty text on either side matches nothing; for short items see ``LeakRules``. Texts may have any length.
    Null ids are treated like any other id, duplicate rows count once, and other columns are not read. If either input
    is empty, so is the result.
    """
    sc = documents.sparkSession.sparkContext
    texts = select_texts(documents, ROW_KEY_SQL)
    items = checkpoint_with_stats(
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    num_blocks = max(
        1, math.ceil(items.bytes / BLOCK_BYTES), math.ceil(items.rows / BLOCK_ITEMS)
    )
    block_matches = []
    with scratch_tables(documents.sparkSession) as materialize:
        candidates = (
            materialize(_filter_candidate_texts(texts, items.frame, rules)).frame
            if num_blocks > 1
            else texts
        )
        for block_id in range(num_blocks):
            block = (
                items.frame.filter(
                    f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
                )
                .toArrow()
                .sort_by("text")
            )
            index = sc.broadcast(
                BenchmarkIndex(block["item_id"].to_pylist(), block["text"], rules)
            )
            block_matches.append(store(_search_index(candidates, index)).frame)
            index.destroy()
    best_match_sql = "max_by(struct(first_word, n_words, distance, similarity), struct(similarity, -first_word, n_words)) AS best"
    leaks = (
        reduce(DataFrame.union, block_matches)
        .groupBy("key", "item_id")
        .agg(F.expr(best_match_sql))
    )
    return leaks.select("key.doc_id", "item_id", "best.*", "key")


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Report doc_id, contaminated, n_items matched, and the closest match's item_id and similarity for each input row.

    Ties go to the smallest item_id. If an id has several texts, such as an item and its lines, the similarity refers to
    the text that matched, and first_word and n_words locate the matching passage.
    """
    closest = F.expr(
        "min(struct(-similarity AS unlikeness, item_id, first_word, n_words)) AS closest"
    )
    leaks = (
        find_leaks(documents, benchmark, rules)
        .groupBy("key")
        .agg(F.expr("count(*) AS n_items"), closest)
    )
    return (
        documents.selectExpr(ROW_KEY_SQL)
        .join(leaks, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "closest.item_id",
            "nvl(-closest.unlikeness, 0D) AS similarity",
            "closest.first_word",
            "closest.n_words",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    return drop_rows_by_key(documents, find_leaks(documents, benchmark, rules))


def add_line_variants(
    benchmark: DataFrame, min_words: int = MIN_LINE_WORDS
) -> DataFrame:
    """Add each item's long lines as rows with the same id, since line dedup may have removed the rest of a leaked item."""
    lines_sql = (
        rf"filter(split(text, '\n'), line -> regexp_count(line, '\\S+') >= {min_words})"
    )
    return benchmark.selectExpr(
        "item_id", f"explode(array_union(array(text), {lines_sql})) AS text"
    )


def add_line_dedup_variants(benchmark: DataFrame) -> DataFrame:
    """Extend ``add_line_variants`` with what remains after line dedup of an item repeatedly embedded in other text.

    These variants keep the item's first and last lines, which the surrounding text makes unique, with and without the
    short lines between them.
    """
    lines = benchmark.selectExpr(
        "item_id", r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines"
    )
    is_first_or_last = "place IN (0, size(lines) - 1)"
    variants_sql = ", ".join(
        rf"array_join(filter(lines, (line, place) -> {predicate}), '\n')"
        for predicate in (
            is_first_or_last,
            f"{is_first_or_last} OR length(trim(line)) < {MIN_CHARS}",
        )
    )
    variants = lines.filter("size(lines) > 2").selectExpr(
        "item_id", f"explode(array({variants_sql})) AS text"
    )
    has_enough_words = (
        F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+")) >= LeakRules.shingle_words
    )
    return add_line_variants(benchmark).union(variants.filter(has_enough_words))


def _filter_candidate_texts(
    texts: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Keep only the texts that could pass the exact similarity check for at least one item."""

    def compute_weights(batches: Batches) -> Batches:
        return (
            weights
            for batch in batches
            for weights in compute_item_weights(batch["text"], rules)
        )

    shingles = map_text_batches(
        items, compute_weights, "key bigint, width bigint, weight bigint"
    )
    widths = [width for [width] in shingles.select("width").distinct().collect()]
    min_weights = HashedTable.write(
        shingles.groupBy("key").agg(F.expr("min(weight) AS weight")),
        "benchmark-shingles",
    )

    def filter_candidates(batches: Batches) -> Batches:
        return (
            batch.filter(
                flag_leak_candidates(
                    Words.of(batch["text"]), widths, min_weights.look_up, rules
                )
            )
            for batch in batches
        )

    return map_text_batches(texts, filter_candidates, f"{KEY_COLUMN_DDL}, text string")


def _search_index(texts: DataFrame, index: Broadcast) -> DataFrame:
    def search(batches: Batches) -> Batches:
        for batch in batches:
            if matches := list(index.value.find(batch["text"])):
                row_indices, leaks = zip(*matches)
                columns = map(pa.array, zip(*leaks), _LEAK_ARROW_TYPES)
                yield pa.record_batch(
                    [batch["key"].take(list(row_indices)), *columns],
                    ["key", *leaks[0]._fields],
                )

    return map_text_batches(texts, search, f"{KEY_COLUMN_DDL}, {_LEAK_SCHEMA}")
