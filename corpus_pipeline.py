"""Five-stage pipeline that turns raw documents into packed training sequences. Each stage consumes the previous output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the tables directory. All stages except the last preserve
the input schema. See the operators' docstrings for how nulls, empty and long texts, duplicate rows, empty tables and
extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.corpus import read_corpus_table
from foldwise.llm.decontamination import drop_contaminated, add_line_dedup_variants
from foldwise.llm.jobs import pack_for_training
from foldwise.llm.line_dedup import drop_repeated_lines
from foldwise.llm.quality import drop_low_quality
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or atypical for their language."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document. Documents left blank are dropped; null texts are kept."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or its line-deduplicated variant. Null and empty texts are kept."""
    return drop_contaminated(
        docs, add_line_dedup_variants(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a 2048-token sequence.

    A null or empty text yields one chunk with only the EOS token, and only texts longer than a sequence are split.
    Null ids and duplicate rows are packed normally. An empty table yields no rows, and extra columns are ignored.
    """
    return pack_for_training(docs).pieces(F.expr("crc32(ids) AS ids_crc32"), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir)).frame
        return last_stage(spark, docs, sf_dir)
