"""Score text toxicity after reversing obfuscations such as "1d10t", "i d i o t" or "idiooot".

A character language model built from the whole corpus drives the decoder in ``kernels.lattice``, and a noisy-OR
classifier is fitted to the labelled, deobfuscated texts. Texts are decoded and scored within their partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.kernels.arrow import to_list_array, with_columns
from foldwise.llm.character_model import count_character_grams, store_character_model
from foldwise.llm.corpus import map_text_batches, select_texts
from foldwise.llm.kernels.characters import CharacterModel
from foldwise.llm.kernels.lattice import deobfuscate_texts
from foldwise.llm.kernels.noisy_or import NoisyOr, extract_distinct_terms, fit_noisy_or
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.selection import hash_sample
from foldwise.runtime.tasks import Batches, extend_schema

MAX_LABELLED = 100_000
# A term is selected as a feature if it at least doubles the odds of toxicity and reaches this z-score.
MIN_Z_SCORE = 4.0
MIN_TOXIC_TEXTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    classifier: NoisyOr


def restore_texts(
    documents: DataFrame, char_model: CharacterModel, *columns: str
) -> DataFrame:
    """Return ``columns`` and the case-folded, deobfuscated ``text``. Null text becomes an empty string."""

    def deobfuscate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield with_columns(
                batch,
                text=pa.array(
                    deobfuscate_texts(batch["text"].to_pylist(), char_model),
                    pa.string(),
                ),
            )

    texts = select_texts(documents, *columns)
    return map_text_batches(texts, deobfuscate_batches, extend_schema(texts))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    The character model uses all documents. The classifier is fitted on a hash sample of at most ``max_labelled``
    labels, which also bounds its size; the id is not a feature. Labels that are null or have no matching document are
    ignored. Duplicate texts count once and are toxic if any of their labels is toxic. Without labels, every score
    is 0.5.
    """
    char_model = store_character_model(count_character_grams(documents))
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS toxic"
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(hash_sample(valid_labels, max_labelled)), "doc_id"
    )
    with scratch_tables(documents.sparkSession) as materialize:
        numbered = restore_texts(labelled, char_model, "toxic").withColumn(
            "number", F.monotonically_increasing_id()
        )
        deobfuscated = materialize(numbered).frame
        by_text_hash = deobfuscated.groupBy(F.xxhash64("text"))
        deduped_labels = by_text_hash.agg(
            F.expr("min(number) AS number"), F.expr("max(toxic) AS toxic")
        )
        examples = deobfuscated.drop("toxic").join(
            materialize(deduped_labels.select("number", "toxic")).frame, "number"
        )
        return ToxicityModel(char_model, _fit_classifier(examples))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and ``score``, the toxicity probability of the full deobfuscated text, for every row.

    Null or empty text scores the same as text with no predictive terms. Texts and words may be any length, and length
    alone does not increase the score. Ties between equal-cost decodings of a span are broken deterministically. Null
    and duplicate ids pass through, empty input returns no rows, and other columns are not read.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            deobfuscated = deobfuscate_texts(
                batch["text"].to_pylist(), model_broadcast.value.characters
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model_broadcast.value.classifier.score(deobfuscated),
                }
            )

    return map_text_batches(
        select_texts(documents, "bigint(doc_id) AS doc_id"),
        score_batches,
        "doc_id bigint, score double",
    )


def _fit_classifier(examples: DataFrame) -> NoisyOr:
    num_texts, num_toxic = examples.selectExpr(
        "count(*)", "count_if(toxic = 1)"
    ).first()
    term_stats = (
        _select_predictive_terms(
            select_texts(examples, "toxic"), (num_toxic + 1) / (num_texts + 2)
        )
        .toArrow()
        .sort_by("term")
    )
    terms = term_stats["term"].combine_chunks()

    def find_term_indices(batches: Batches) -> Batches:
        for batch in batches:
            _, row_indices, term_indices = extract_distinct_terms(
                batch["text"].to_pylist(), terms
            )
            counts = np.bincount(row_indices, minlength=batch.num_rows)
            yield pa.record_batch(
                {"places": to_list_array(pa.array(term_indices, pa.int32()), counts)}
            )

    positives = map_text_batches(
        select_texts(examples.filter("toxic = 1")),
        find_term_indices,
        "places array<int>",
    ).toArrow()["places"]
    return fit_noisy_or(
        terms, np.asarray(term_stats["texts"]), num_texts, positives.combine_chunks()
    )


def _select_predictive_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each ``term`` whose ``texts`` have a toxicity rate significantly above ``base_rate``."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            terms, row_indices, term_indices = extract_distinct_terms(
                batch["text"].to_pylist()
            )
            toxic_freq = np.bincount(
                term_indices[np.asarray(batch["toxic"])[row_indices] == 1],
                minlength=len(terms),
            )
            doc_freq = np.bincount(term_indices, minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "texts": doc_freq, "toxic": toxic_freq}
            ).filter(doc_freq > 0)

    by_term = map_text_batches(
        examples, count_terms, "term string, texts bigint, toxic bigint"
    ).groupBy("term")
    toxic_freq = F.col("toxic")
    doc_freq = F.col("texts")
    z_score = (toxic_freq - base_rate * doc_freq) / F.sqrt(
        doc_freq * base_rate * (1 - base_rate)
    )
    is_predictive = (
        (z_score >= MIN_Z_SCORE)
        & (toxic_freq >= MIN_TOXIC_TEXTS)
        & (toxic_freq >= doc_freq * 2 * base_rate / (1 + base_rate))
    )
    return by_term.agg(
        F.sum(toxic_freq).alias("toxic"), F.sum(doc_freq).alias("texts")
    ).filter(is_predictive)
