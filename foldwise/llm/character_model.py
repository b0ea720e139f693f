"""Build a character n-gram model from a corpus and store it for lookup from any task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.kernels.arrow import with_columns
from foldwise.llm.hashed_table import HashedTable
from foldwise.llm.kernels.characters import (
    NGRAM_ORDER,
    WORD_START,
    CharacterModel,
    hash_ngram_strings,
)
from foldwise.llm.vocabulary import count_words
from foldwise.runtime.tasks import Batches, map_batches, extend_schema


def count_character_grams(documents: DataFrame) -> DataFrame:
    """Return each character n-gram (``gram``) in the corpus's words with its occurrence count (``uses``)."""
    # UTF-32 is fixed-width, so an n-gram can be sliced by offset without scanning the word.
    padded = count_words(documents).selectExpr(
        f"encode('{WORD_START}' || word || ' ', 'UTF-32') AS padded", "uses"
    )
    offsets = padded.selectExpr(
        "*", f"explode(sequence(1, length(padded) - {4 * NGRAM_ORDER - 1}, 4)) AS start"
    )
    ngrams = offsets.groupBy(
        F.expr(f"substr(padded, start, {4 * NGRAM_ORDER}) AS gram")
    ).agg(F.expr("sum(uses) AS uses"))
    return ngrams.selectExpr("decode(gram, 'UTF-32') AS gram", "uses")


def store_character_model(ngrams: DataFrame) -> CharacterModel:
    """Write statistics for any number of ``ngrams`` to a hashed table and return a model backed by it."""

    def add_keys(batches: Batches) -> Batches:
        return (
            with_columns(
                batch, key=hash_ngram_strings(batch["gram"].to_pylist()).view(np.int64)
            )
            for batch in batches
        )

    statistics = _aggregate_ngram_stats(ngrams)
    keyed_stats = map_batches(
        statistics, add_keys, extend_schema(statistics, "key bigint")
    )
    return CharacterModel(
        HashedTable.write(keyed_stats.drop("gram"), "character-model").look_up
    )


def _aggregate_ngram_stats(ngrams: DataFrame) -> DataFrame:
    """For n-grams of every order, compute ``uses`` and their continuation counts: ``total`` and distinct ``followers``."""
    suffixes = ngrams.selectExpr("*", f"explode(sequence(1, {NGRAM_ORDER})) AS chars")
    counts = suffixes.groupBy(F.expr("right(gram, chars) AS gram")).agg(
        F.expr("sum(uses) AS uses")
    )
    contributions = counts.selectExpr(
        "stack(2, gram, uses, 0L, 0L, left(gram, length(gram) - 1), 0L, uses, 1L) AS (gram, uses, total, followers)"
    )
    return contributions.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in ("uses", "total", "followers"))
    )
