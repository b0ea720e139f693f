"""Jobs that apply the corpus operators to stored tables. Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.byte_pairs import Vocabulary
from foldwise.llm.corpus import read_corpus_table
from foldwise.llm.decontamination import build_contamination_report, add_line_variants
from foldwise.llm.hard_negatives import mine_hard_negatives
from foldwise.llm.line_dedup import dedup_lines
from foldwise.llm.packing import Packing, pack_documents
from foldwise.llm.prefix_trie import build_prefix_trie
from foldwise.llm.quality import evaluate_quality
from foldwise.llm.secret_scan import (
    SecretModel,
    build_corpus_dictionary,
    fit_secret_model,
    scan_secrets,
)
from foldwise.llm.sharding import assign_shards
from foldwise.llm.simhash import find_near_duplicate_groups
from foldwise.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from foldwise.llm.tokenizing import resolve_tokenizer_path
from foldwise.llm.toxicity import fit_toxicity, score_toxicity
from foldwise.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from foldwise.runtime.files import exists
from foldwise.runtime.workspace import resolve_output_folder
from foldwise.sources.tables import table_path

log = logging.getLogger(__name__)

URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.7
_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rules that match its URL or its aliases."""
    return classify_urls(
        read_corpus_table(spark, tables_dir, "pages"),
        build_rule_table(spark, URL_RULES),
    )


def token_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read the files back and return a checksum per document."""
    output_path = resolve_output_folder(spark, output_dir, "token-files")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, tables_dir, "documents"),
        output_path,
        tokenizer_path,
        end_id=1,
    )
    tokens_df = read_token_files(read_token_index(spark, output_path), output_path)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels for a third of the ids are held out for evaluation."""
    documents_df = read_corpus_table(spark, tables_dir, "documents")
    model = fit_toxicity(
        documents_df,
        read_corpus_table(spark, tables_dir, "labels").filter(f"NOT {_HOLDOUT_FILTER}"),
    )
    columns = (
        "doc_id",
        f"{_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )
    return score_toxicity(documents_df, model).selectExpr(*columns)


def pack_for_training(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> Packing:
    """Tokenize the documents with byte-level BPE and pack them into 2048-token sequences."""
    return pack_documents(
        documents_df,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
        capacity=2048,
    )


def sequence_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position and checksum of each chunk."""
    packing = pack_for_training(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer_dir
    )
    return packing.pieces(F.expr("crc32(ids) AS ids_crc32"))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item or one of its longer lines, with the closest match."""
    documents_df, benchmark_df = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return build_contamination_report(documents_df, add_line_variants(benchmark_df))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of a line in an earlier document, and list the removed lines."""
    return dedup_lines(read_corpus_table(spark, tables_dir, "documents"))


def secret_scan(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = 0.5,
    findings: DataFrame | str | None = None,
) -> DataFrame:
    """Locate and score candidate credentials in all documents, using a model trained on labelled ``findings``.

    ``findings`` is a DataFrame or Parquet path and defaults to the findings table. Without it, all candidates score 1.
    """
    documents_df = read_corpus_table(spark, tables_dir, "documents")
    default_path = table_path(tables_dir, "findings")
    if findings is None and not exists(spark, default_path):
        log.warning(
            "%s has no labelled findings, so no false positive is removed", tables_dir
        )
        return scan_secrets(documents_df, SecretModel(), threshold)
    labelled_df = (
        findings
        if isinstance(findings, DataFrame)
        else spark.read.parquet(findings or default_path)
    )
    return scan_secrets(
        documents_df,
        fit_secret_model(labelled_df, build_corpus_dictionary(documents_df)),
        threshold,
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each document's quality by length, repetition and divergence from its language."""
    return evaluate_quality(read_corpus_table(spark, tables_dir, "documents"))


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, tables_dir, "documents"),
        shingle_words=4,
        max_distance=4,
    )
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def sharding(
    spark: SparkSession, tables_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard.

    Shards are balanced by size rather than derived from a key, so adding a shard may change any assignment.
    """
    assignments_df = assign_shards(
        read_corpus_table(spark, tables_dir, "documents"), shards=shards
    )
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
    return assignments_df.selectExpr(*columns)


def byte_pair_round_trip(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    ranks: str = "byte_bpe_50k.tiktoken",
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and hashes of the ids and decoded text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(ranks, tokenizer_dir))
    return vocabulary.encode(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        F.sha2(vocabulary.as_uint32("ids"), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


def describe_prefixes(
    turns_df: DataFrame, conversations_df: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of the conversation prefix trie, each with a hash of the conversations that end there."""
    metric_columns = (
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
    nodes_df = build_prefix_trie(turns_df, conversations_df).with_ending_digests()
    return nodes_df.select("conv_id", "depth", "parent_conv_id", *metric_columns)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct prefix with its conversation count and the words saved by prefix sharing in its subtree."""
    return describe_prefixes(read_corpus_table(spark, tables_dir, "conversations"))


def hard_negatives(
    spark: SparkSession, tables_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets from all embeddings, using ids divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(
        read_corpus_table(spark, tables_dir, "embeddings"),
        f"vec_id % {anchor_every:d} = 0",
    )
