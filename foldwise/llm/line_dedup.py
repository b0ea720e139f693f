"""Removing lines that repeat across a corpus, exactly or with a few characters changed, by built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.corpus import ROW_KEY_SQL, to_keyed_rows, select_texts
from foldwise.llm.edit_join import find_similar_lines
from foldwise.llm.scratch import MaterializeFn, scratch_tables, store

MAX_EDITS = 2
# Shorter lines, such as "Yes." and "Yet.", are a few edits apart without being related, so they must be equal.
MIN_CHARS = 20
# A short line in this share of the documents is boilerplate, unless they are so few that chance could explain it.
COMMON_DOC_FRACTION = 0.001
MIN_COMMON_DOCUMENTS = 10

# 96 bits, so that even a trillion distinct lines are unlikely to hold a collision.
_LINE_ID_SQL = "struct(xxhash64(line) AS hash, crc32(line) AS checksum) AS line_id"
_LINES_SQL = r"split(string(row.text), '\n')"
_DEDUPED_TEXT_SQL = rf"""
    CASE WHEN size(removed) = 0 THEN string(row.text) ELSE transform(array({_LINES_SQL}), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed.line_no), line_no -> lines[line_no]), '\n'
    ))[0] END
"""


def dedup_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    common_share: float = COMMON_DOC_FRACTION,
) -> DataFrame:
    """Per row: doc_id, the ``text`` without repeated lines, ``n_removed``, and the lines ``removed``.

    Lines end at a line feed and are compared without the spaces around them. Those of ``min_chars`` or more link if
    they are at most ``max_edits`` insertions, deletions or substitutions apart, and links chain into classes. Each
    class keeps its first line in the document with the smallest id. ``removed`` lists line_no (from 0), class_id and
    kept_in (that document) of the others.

    A shorter line, unless blank, forms a class with its exact repeats. These go if the documents that hold the line
    number at least ``common_share`` of the rows and at least ``MANY_DOCUMENTS``. Rarer ones go from a document all of
    whose lines stand in earlier ones, so that a copy leaves no stub.

    A null text stays null. Null ids rank last. Rows that share an id are each treated as that
    document, so repeated rows get repeated results. Lines and texts may have any length. An empty table gives no
    rows, and other columns are not read.
    """
    marked = _mark_duplicate_lines(
        documents.select("doc_id", "text"), max_edits, min_chars, common_share
    )
    return marked.selectExpr(
        "row.doc_id",
        f"{_DEDUPED_TEXT_SQL} AS text",
        "size(removed) AS n_removed",
        "removed",
    )


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    common_share: float = COMMON_DOC_FRACTION,
) -> DataFrame:
    """The documents with all their columns and the texts of ``dedup_lines``; ``n_chars`` follows if there is one.

    A document that has lost lines and has only white space left goes altogether.
    """
    marked = _mark_duplicate_lines(documents, max_edits, min_chars, common_share)
    # Through the explode, the filter reads the new text instead of computing it a second time.
    cleaned = marked.selectExpr(
        "row",
        "size(removed) > 0 AS changed",
        f"explode(array({_DEDUPED_TEXT_SQL})) AS text",
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.col("changed"), length).otherwise(F.col("row.n_chars"))
        )
    return (
        cleaned.filter(~F.col("changed") | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _mark_duplicate_lines(
    documents: DataFrame, max_edits: int, min_chars: int, common_share: float
) -> DataFrame:
    many = max(MIN_COMMON_DOCUMENTS, common_share * documents.count())
    exploded = select_texts(documents, ROW_KEY_SQL).selectExpr(
        "key", r"posexplode(split(text, '\n')) AS (line_no, raw)"
    )
    # Counting characters scans a line, which its bytes mostly make unnecessary.
    is_long = f"octet_length(line) >= {4 * min_chars} OR length(line) >= {min_chars}"
    is_compared = rf"{is_long} OR line RLIKE r'\S'"
    lines = exploded.selectExpr("key", "line_no", "trim(raw) AS line").filter(
        is_compared
    )
    with scratch_tables(documents.sparkSession) as scratch:
        classes = _find_duplicate_clusters(
            lines.withColumn("is_long", F.expr(is_long)), max_edits, many, scratch
        ).hint("shuffle_hash")
        # Adaptive execution splits this join where one line is very frequent.
        repeated = lines.selectExpr("key", "line_no", _LINE_ID_SQL).join(
            classes, "line_id"
        )
        by_class = F.expr(
            "sort_array(collect_set(struct(class_id, line_no, kept_in, is_rare))) AS own"
        )
        listed = repeated.groupBy("key").agg(by_class)
        later = "(line, place) -> NOT line.kept_in <=> key.doc_id OR line.class_id <=> get(own, place - 1).class_id"
        by_line = "line -> struct(line.line_no AS line_no, line.class_id AS class_id, line.kept_in AS kept_in)"
        repeats = listed.selectExpr(
            "key", f"filter(own, {later}) AS repeats"
        ).selectExpr(
            "key",
            f"sort_array(transform(filter(repeats, line -> NOT line.is_rare), {by_line})) AS removed",
            f"transform(filter(repeats, line -> line.is_rare), {by_line}) AS rare",
        )
        removals = store(repeats)
    marked = to_keyed_rows(documents).join(
        removals.frame.hint("shuffle_hash"), "key", "left"
    )
    compared = (
        f"filter(transform({_LINES_SQL}, raw -> trim(raw)), line -> {is_compared})"
    )
    is_copy = f"size(rare) > 0 AND size(removed) + size(rare) = size({compared})"
    removed = f"CASE WHEN {is_copy} THEN sort_array(concat(removed, rare)) ELSE coalesce(removed, array()) END"
    return marked.selectExpr("row", f"{removed} AS removed")


def _find_duplicate_clusters(
    lines: DataFrame, max_edits: int, many: float, scratch: MaterializeFn
) -> DataFrame:
    """line_id, class_id, kept_in and is_rare (short, and not in many documents) of every distinct line that repeats."""
    # A long line gets one row, and a short one a row per document.
    grouped = lines.groupBy(
        "line", "is_long", F.expr("CASE WHEN NOT is_long THEN key.doc_id END AS holder")
    )
    counted = grouped.agg(
        F.expr("count(*) > 1 AS is_copied"), F.expr("min(key.doc_id) AS first_id")
    ).drop("holder")
    distinct = scratch(counted.selectExpr(_LINE_ID_SQL, "*")).frame
    similar = _find_near_duplicate_clusters(
        distinct.filter("is_long"), max_edits, scratch
    ).withColumn("is_rare", F.lit(False))
    return similar.unionByName(
        _find_exact_duplicate_clusters(distinct.filter("NOT is_long"), many)
    )


def _find_exact_duplicate_clusters(held: DataFrame, many: float) -> DataFrame:
    counted = held.groupBy("line_id").agg(
        F.expr("count(*) AS documents"), F.expr("min(first_id) AS kept_in")
    )
    columns = (
        "line_id",
        "line_id.hash AS class_id",
        "kept_in",
        f"documents < {many} AS is_rare",
    )
    return counted.filter("documents > 1").selectExpr(*columns)


def _find_near_duplicate_clusters(
    distinct: DataFrame, max_edits: int, scratch: MaterializeFn
) -> DataFrame:
    components = connected_components(
        find_similar_lines(distinct.select("line_id", "line"), max_edits, scratch)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "line_id"), "line_id", "left"
    )
    members = members.filter("is_copied OR component IS NOT NULL")
    members = scratch(
        members.selectExpr(
            "line_id", "first_id", "coalesce(component, line_id) AS component"
        )
    ).frame
    keepers = scratch(
        members.groupBy("component").agg(F.expr("min(first_id) AS kept_in"))
    ).frame
    return members.join(keepers, "component").selectExpr(
        "line_id", "component.hash AS class_id", "kept_in"
    )
