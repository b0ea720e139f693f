"""Detect near-duplicate documents using SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance k match on at least one of k + 1 bit blocks, so only fingerprints that share a
block are compared. Identical fingerprints are deduplicated first, skewed buckets are split again on the bits outside
their block, and each bucket emits a spanning forest instead of all its matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.buckets import MAX_SPLITS, split_skewed_buckets
from foldwise.llm.components import connected_components
from foldwise.llm.corpus import (
    KEY_COLUMN_DDL,
    ROW_KEY_SQL,
    to_keyed_rows,
    map_text_batches,
    select_texts,
    drop_rows_by_key,
)
from foldwise.llm.kernels.fingerprints import (
    BITS,
    find_spanning_edges,
    split_mask,
    compute_simhash,
)
from foldwise.llm.scratch import MaterializeFn, scratch_tables, store
from foldwise.operators.lookup import salted_join
from foldwise.operators.ranking import top_n_per_group
from foldwise.runtime.session import create_small_dataframe
from foldwise.runtime.tasks import Batches, map_batches

BUCKET_LIMIT = 2048
# Above this Hamming distance, blocks have too few bits to be selective.
MAX_DISTANCE = 15


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, the 64-bit ``fingerprint``, ``component_id`` and ``key`` for each row.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are weighted by frequency. A text shorter
    than ``shingle_words`` is a single shingle. A null or blank text has fingerprint 0, which is matched like any other.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the connected component, and is null only if all of its ids are null. Duplicate rows produce duplicate
    results, empty input produces no rows, texts may be any length, and other columns are not read.
    """
    return _assign_components(documents, shingle_words, max_distance).drop("component")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    If several texts in a group share that id, or all of its ids are null, the text hash breaks the tie.
    """
    groups = _assign_components(documents, shingle_words, max_distance)
    canonical_keys = top_n_per_group(
        groups.filter("doc_id <=> component_id"), ["component"], ["key.digest"], 1
    ).select("key")
    key_counts = (
        groups.groupBy("key")
        .count()
        .join(canonical_keys.withColumn("stays", F.lit(True)), "key", "left")
    )
    duplicate_keys = store(key_counts.filter("stays IS NULL OR count > 1")).frame
    unique_documents = drop_rows_by_key(documents, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_documents
    return unique_documents.union(
        top_n_per_group(
            to_keyed_rows(documents).join(repeated_canonical_keys, "key"),
            ["key"],
            ["key"],
            1,
        ).select("row.*")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``find_near_duplicate_groups`` output plus ``component``, which distinguishes groups sharing an id."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must lie between 0 and {MAX_DISTANCE}"
        )

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            fingerprints = np.array(
                [compute_simhash(text, shingle_words) for text in texts]
            )
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": fingerprints.view(np.int64)}
            )

    with scratch_tables(documents.sparkSession) as materialize:
        rows = materialize(
            map_text_batches(
                select_texts(documents, ROW_KEY_SQL),
                compute_fingerprints,
                f"{KEY_COLUMN_DDL}, fingerprint bigint",
            )
        ).frame
        distinct_fingerprints = materialize(
            rows.groupBy("fingerprint").agg(F.expr("min(key.doc_id) AS first_id"))
        ).frame
        components = connected_components(
            _build_similarity_edges(
                distinct_fingerprints.select("fingerprint"), max_distance, materialize
            )
        )
        members = distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = materialize(
            members.withColumn("component", F.coalesce("component", "fingerprint"))
        ).frame
        component_ids = materialize(
            members.groupBy("component").agg(F.expr("min(first_id) AS component_id"))
        ).frame
        component_lookup = members.join(component_ids, "component").select(
            "fingerprint", "component", "component_id"
        )
        assignments = salted_join(rows, component_lookup, "fingerprint")
        return store(
            assignments.select(
                "key.doc_id", "fingerprint", "component_id", "key", "component"
            )
        ).frame


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, materialize: MaterializeFn
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance``."""
    block_masks = F.broadcast(
        _build_block_masks(fingerprints.sparkSession, max_distance + 1)
    )

    def split_buckets(entries: DataFrame) -> DataFrame:
        bucket_sql = "xxhash64(bucket, block, fingerprint & block) AS bucket"
        return entries.join(block_masks, "free").selectExpr(
            "fingerprint", "free & ~block AS free", bucket_sql
        )

    def find_bucket_edges(batches: Batches) -> Batches:
        for batch in batches:
            bucket_arrays = (np.asarray(bucket.values) for bucket in batch["members"])
            edges = [
                members[[a, b]]
                for members in bucket_arrays
                for a, b in find_spanning_edges(members.view(np.uint64), max_distance)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    entries = split_buckets(
        fingerprints.selectExpr("fingerprint", "-1L AS free", "0L AS bucket")
    )
    tiled = split_skewed_buckets(
        entries, "fingerprint", BUCKET_LIMIT, split_buckets, materialize
    )
    tile_pairs = tiled.groupBy(
        "bucket", F.least("tile", "other_tile"), F.greatest("tile", "other_tile")
    )
    buckets = tile_pairs.agg(
        F.expr("sort_array(collect_list(fingerprint)) AS members")
    ).filter("size(members) > 1")
    return map_batches(
        buckets.select("members"), find_bucket_edges, "a bigint, b bigint"
    )


def _build_block_masks(spark: SparkSession, blocks: int) -> DataFrame:
    """Build a lookup table from each reachable mask of unused (``free``) bits to the block masks it splits into."""
    masks, rows = {2**BITS - 1}, set()
    for _ in range(MAX_SPLITS + 1):
        level_rows = {
            (free, block) for free in masks for block in split_mask(free, blocks)
        }
        masks, rows = {free & ~block for free, block in level_rows}, rows | level_rows
    signed_rows = np.array(sorted(rows), np.uint64).view(np.int64).tolist()
    return create_small_dataframe(
        spark,
        ({"free": free, "block": block} for free, block in signed_rows),
        "free bigint, block bigint",
    )
