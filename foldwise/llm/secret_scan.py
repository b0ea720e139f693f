"""Detect credentials in text, using broad patterns to find candidates and a random forest to filter false positives.

A *finding* is a (path, before, candidate, after) row: a suspicious string, its source path and its surrounding context.
``find_candidates`` extracts findings, and the classifier is trained on a manually labelled subset to distinguish real
keys from checksums, placeholders and test fixtures.
"""

from dataclasses import dataclass
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwise.kernels.arrow import with_columns
from foldwise.llm.corpus import map_text_batches, select_texts
from foldwise.llm.hashed_table import HashedTable
from foldwise.llm.kernels.findings import (
    CREDENTIAL_STEMS,
    MAX_DICTIONARY_CHARS,
    MIN_DICTIONARY_CHARS,
    SHAPE_FEATURES,
    find_candidate_spans,
    iter_candidate_words,
    extract_shape_features,
)
from foldwise.llm.scratch import scratch_tables, store
from foldwise.llm.selection import hash_sample
from foldwise.llm.vocabulary import count_words
from foldwise.presets import SEED
from foldwise.runtime.files import temporary_folder
from foldwise.runtime.tasks import Batches, map_batches, extend_schema
from foldwise.runtime.workspace import get_shared_root

CONTEXT_CHARS = 48
NEIGHBOUR_WORDS = 3
# Minimum word frequency, as a fraction of labelled contexts or of corpus words. A word must also occur at least twice.
MIN_CONTEXT_FRACTION = 0.002
MIN_DICTIONARY_FRACTION = 1e-7
MAX_FINDINGS = 20_000

_PARTS = ("path", "before", "candidate", "after")
_SPARK_HASH_SEED = 42
_LOOKUP_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier. Without a ``forest``, false positives cannot be identified and every candidate scores 1."""

    dictionary: HashedTable | None = None
    forest: PipelineModel | None = None


def build_corpus_dictionary(documents: DataFrame) -> HashedTable:
    """Build a lookup table of the words in the corpus, excluding rare words."""
    words = count_words(documents).filter(
        f"length(word) BETWEEN {MIN_DICTIONARY_CHARS} AND {MAX_DICTIONARY_CHARS}"
    )
    with scratch_tables(documents.sparkSession) as materialize:
        counts = materialize(
            words.filter("uses > 1").selectExpr("xxhash64(word) AS key", "uses")
        ).frame
        min_count = MIN_DICTIONARY_FRACTION * counts.selectExpr("sum(uses)").scalar()
        return HashedTable.write(
            counts.filter(F.col("uses") >= min_count), "dictionary"
        )


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Scan each text in full and return its findings with doc_id, start (0-based, in code points) and length."""

    def extract_findings(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].to_pylist()
            if spans := [
                (row, *span)
                for row, text in enumerate(texts)
                for span in find_candidate_spans(text)
            ]:
                yield with_columns(
                    batch.select(["doc_id", "path"]).take([row for row, _, _ in spans]),
                    start=[start for _, start, _ in spans],
                    length=[end - start for _, start, end in spans],
                    before=[
                        texts[row][max(start - CONTEXT_CHARS, 0) : start]
                        for row, start, _ in spans
                    ],
                    candidate=[texts[row][start:end] for row, start, end in spans],
                    after=[
                        texts[row][end : end + CONTEXT_CHARS] for row, _, end in spans
                    ],
                )

    texts = select_texts(
        documents, "bigint(doc_id) AS doc_id", f"string(`{path_column}`) AS path"
    )
    schema = "doc_id bigint, path string, start bigint, length bigint, before string, candidate string, after string"
    return map_text_batches(texts, extract_findings, schema)


def fit_secret_model(
    findings: DataFrame,
    dictionary: HashedTable,
    max_findings: int = MAX_FINDINGS,
    num_trees: int = 40,
    max_depth: int = 14,
) -> SecretModel:
    """Fit the random forest on a hash sample of up to ``max_findings`` findings with a boolean ``is_secret`` label.

    Findings with a null label are ignored, and other nulls are treated as empty strings. The returned model has no
    forest unless both classes are present.
    """
    labelled = findings.filter("is_secret IS NOT NULL").selectExpr(
        *_PARTS, "double(is_secret) AS label"
    )
    # The forest's random sampling depends on row order and partitioning; the hash sample makes both deterministic.
    sample = hash_sample(labelled, max_findings)
    context_vectorizer = CountVectorizer(
        inputCol="terms", outputCol="context", binary=True
    )
    stages = [
        context_vectorizer,
        VectorSizeHint(inputCol="shape", size=len(SHAPE_FEATURES)),
        VectorAssembler(inputCols=["shape", "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=SEED,
        ),
    ]
    with temporary_folder(
        findings.sparkSession, get_shared_root(findings.sparkSession)
    ) as folder:
        training_data = store(
            _extract_features(sample, dictionary).select("shape", "terms", "label"),
            folder,
        )
        if not training_data.frame.selectExpr("min(label) < max(label)").first()[0]:
            return SecretModel()
        context_vectorizer.setMinDF(max(2.0, MIN_CONTEXT_FRACTION * training_data.rows))
        # Save and reload: a newly fitted forest references its training data and session, which are not serializable.
        Pipeline(stages=stages).fit(training_data.frame).save(f"{folder}/forest")
        return SecretModel(dictionary, PipelineModel.load(f"{folder}/forest"))


def score_findings(findings: DataFrame, model: SecretModel, *columns: str) -> DataFrame:
    """Return the given ``columns`` of each finding plus ``score``, the predicted probability that it is a secret."""
    if model.forest is None:
        return findings.select(*columns, F.lit(1.0).alias("score"))
    model_input = findings.select(*_PARTS, F.struct(*columns).alias("kept"))
    scored = model.forest.transform(_extract_features(model_input, model.dictionary))
    return scored.select("kept.*", vector_to_array("probability")[1].alias("score"))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return doc_id, start, length, score and is_secret for each candidate in ``documents`` (doc_id, text, path).

    The output does not include the secret values. A null or empty text has no candidates, and a null path is treated
    as empty. Texts and candidates may be any length. The threshold is inclusive. Duplicate rows produce duplicate
    findings, null ids pass through, empty input produces no rows, and other columns are not read.
    """
    scored = score_findings(
        find_candidates(documents, path_column), model, "doc_id", "start", "length"
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def _extract_features(findings: DataFrame, dictionary: HashedTable) -> DataFrame:
    """Add each candidate's ``shape`` features and context ``terms`` (path words, nearby words and punctuation).

    The word just before the candidate is also emitted as a separate term. For that term, words containing a credential
    stem are normalized to a single token, so the model generalizes to unseen names.
    """
    filled = findings.fillna("", _PARTS)

    def add_shape_features(batches: Batches) -> Batches:
        for batch in batches:
            candidates = batch["candidate"].to_pylist()
            known_words = _lookup_known_words(candidates, dictionary)
            shapes = [
                extract_shape_features(candidate, known_words)
                for candidate in candidates
            ]
            yield with_columns(batch, shape=pa.array(shapes, pa.list_(pa.float64())))

    def tokenize(column: str) -> Column:
        return F.transform(
            F.regexp_extract_all(column, F.lit(r"\p{Lu}?[\p{L}&&\P{Lu}]+|\p{Lu}+"), 0),
            F.lower,
        )

    def prefix_terms(prefix: str, terms: Column) -> Column:
        return F.transform(terms, lambda term: F.concat_ws(" ", F.lit(prefix), term))

    preceding_words = F.slice(F.reverse(tokenize("before")), 1, NEIGHBOUR_WORDS)
    terms = F.concat(
        prefix_terms("path", tokenize("path")),
        prefix_terms("before", preceding_words),
        prefix_terms(
            "name",
            F.array(
                F.regexp_replace(
                    F.get(preceding_words, 0),
                    f"^.*(?:{CREDENTIAL_STEMS}).*$",
                    "credential",
                )
            ),
        ),
        prefix_terms(
            "sign", F.array(F.regexp_extract("before", r"""([=:"']?)\s*$""", 1))
        ),
        prefix_terms("after", F.slice(tokenize("after"), 1, NEIGHBOUR_WORDS)),
        prefix_terms("closing", F.array(F.left("after", F.lit(1)))),
    )
    features = map_batches(
        filled, add_shape_features, extend_schema(filled, "shape array<double>")
    )
    return features.withColumns({"shape": array_to_vector("shape"), "terms": terms})


def _lookup_known_words(candidates: list[str], dictionary: HashedTable) -> set[str]:
    known_words = set()
    candidate_words = (
        word
        for candidate in set(candidates)
        for _, word in iter_candidate_words(candidate)
    )
    for word_batch in batched(candidate_words, _LOOKUP_BATCH_SIZE):
        keys = np.array(
            [xxh64_intdigest(word.encode(), _SPARK_HASH_SEED) for word in word_batch],
            np.uint64,
        )
        known_words.update(compress(word_batch, dictionary.look_up(keys)[:, 0]))
    return known_words
