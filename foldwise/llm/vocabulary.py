"""Corpus word counts for building dictionaries and character models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import map_text_batches, select_texts
from foldwise.llm.kernels.text import split_normalized_words
from foldwise.runtime.tasks import Batches


def count_words(documents: DataFrame) -> DataFrame:
    """Return each case-folded, alphabetic ``word`` in the corpus with its occurrence count (``uses``)."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            words, counts = (
                split_normalized_words(batch["text"])[0].value_counts().flatten()
            )
            has_digit = pc.match_substring_regex(words, r"\pN")
            yield pa.record_batch({"word": words, "uses": counts}).filter(
                pc.invert(has_digit)
            )

    partial_counts = map_text_batches(
        select_texts(documents), count_batch_words, "word string, uses bigint"
    )
    return partial_counts.groupBy("word").agg(F.expr("sum(uses) AS uses"))
