"""Hard negative mining: find rows of other labels that score close to a positive, excluding likely false negatives.

All vectors are indexed once, using the norm buckets of ``kernels.products``. A grid of tasks scans the buckets, largest
norm first, against blocks of anchors: once for their positives, and once for the negatives of each positive. Both
searches are exact. Only each task's top-k pairs are materialized as rows, and nothing is broadcast.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.validity import is_finite_sql
from foldwise.kernels.arrow import with_columns
from foldwise.llm.kernels.products import (
    MAX_SCORE,
    Bucket,
    TopKInnerProducts,
    bucket_by_norm,
)
from foldwise.llm.scratch import store
from foldwise.operators.grid import StoredBlocks, map_over_blocks
from foldwise.operators.ranking import top_n_per_group
from foldwise.runtime.files import temporary_folder
from foldwise.runtime.session import get_parallelism
from foldwise.runtime.tasks import Batches, extend_schema
from foldwise.runtime.workspace import get_shared_root

_SEARCH_COLUMNS = ["label", "vector", "lowest", "highest"]


@dataclass(frozen=True)
class MiningRules:
    """Positives per anchor, negatives per positive, and the negatives' score range as percentages of the positive's score.

    Components are multiplied by ``scale`` and rounded down, so scores are integers and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "expected counts and a scale of at least 1, and rising percentages from 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column | str, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Mine triplets from ``embeddings`` (vec_id, integer label, embedding) for anchors selected by a predicate on vec_id.

    The columns are anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score. A score is
    the inner product with the anchor. An anchor's positives are the top-scoring other rows with the same label, and a
    positive's negatives are the top-scoring rows with other labels within its score range. Ties go to the smaller id.
    A positive that scores below zero has an empty range, and a positive without negatives produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Vectors may have any
    dimension, and missing components count as zero. Components and scores saturate at the int64 limits. Duplicate ids
    keep the smallest row by label and vector. Empty input returns no rows, and other columns are not read.
    """
    spark = embeddings.sparkSession
    with temporary_folder(spark, get_shared_root(spark)) as folder:
        vectors = store(_quantize_embeddings(embeddings, rules.scale), folder).frame
        index = _build_index(vectors.withColumnRenamed("vec_id", "id"), folder)
        anchors = vectors.filter(is_anchor).withColumnRenamed("vec_id", "id")

        positive_queries = anchors.withColumns(
            {"lowest": F.lit(-MAX_SCORE), "highest": F.lit(MAX_SCORE)}
        )
        positives = _find_top_k_matches(
            positive_queries, index, rules.positives, same_label=True
        )
        one_percent_sql = "CAST(score AS decimal(19, 0)) * 0.01"
        score_ranges = positives.selectExpr(
            "id",
            "match_id AS positive_id",
            "score AS positive_score",
            f"bigint(ceil({one_percent_sql} * {rules.min_percent:d})) AS lowest",
            f"bigint(floor({one_percent_sql} * {rules.max_percent:d})) AS highest",
        )
        negative_queries = score_ranges.filter("lowest <= highest").join(anchors, "id")
        negatives = _find_top_k_matches(
            negative_queries, index, rules.negatives, same_label=False
        )
        columns = (
            "positive_id",
            "rank",
            "match_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return store(negatives.selectExpr("id AS anchor_id", *columns)).frame


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    is_valid = f"vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> {is_finite_sql('x')})"
    vector_sql = f"transform(embedding, x -> floor({scale:d} * double(x)))"
    grouped = embeddings.filter(is_valid).groupBy(F.expr("bigint(vec_id) AS vec_id"))
    return grouped.agg(
        F.expr(f"min(struct(bigint(label) AS label, {vector_sql} AS vector)) AS row")
    ).select("vec_id", "row.*")


def _build_index(vectors: DataFrame, folder: str) -> StoredBlocks:
    """Index vectors in norm buckets. The sort key includes the id so that duplicate vectors can span multiple buckets."""
    squared_norm_sql = (
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS square"
    )
    with_norms = vectors.selectExpr("*", "size(vector) AS width", squared_norm_sql)
    sort_keys = ("width", F.desc("square"), "id")
    sorted_vectors = with_norms.repartitionByRange(
        get_parallelism(vectors.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def split_into_buckets(batches: Batches) -> Batches:
        return (bucket for batch in batches for bucket in bucket_by_norm(batch))

    return StoredBlocks.write(sorted_vectors.drop("square"), split_into_buckets, folder)


def _find_top_k_matches(
    queries: DataFrame, index: StoredBlocks, k: int, same_label: bool
) -> DataFrame:
    """Return each query's key columns with the ``match_id``, ``score`` and ``rank`` of its top ``k`` matches."""

    def search(query_batch: pa.RecordBatch, buckets: Batches) -> Batches:
        top_k = TopKInnerProducts(query_batch, k, same_label)
        for bucket in buckets:
            top_k.search(Bucket(bucket))
        query_indices, ids, scores = top_k.matches()
        yield with_columns(
            query_batch.drop_columns(_SEARCH_COLUMNS).take(query_indices),
            match_id=ids,
            score=scores,
        )

    query_keys = queries.drop(*_SEARCH_COLUMNS)
    matches = map_over_blocks(
        queries,
        index,
        search,
        extend_schema(query_keys, "match_id bigint, score bigint"),
    )
    return top_n_per_group(
        matches, query_keys.columns, [F.desc("score"), "match_id"], k
    )
