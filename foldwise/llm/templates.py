"""Link lines that share a template, such as "<n> readers liked this on <date>", without pairwise comparison.

Lines in a bucket share a segment, so edits can only occur in the *fields* on either side of it. A field's common
prefix and suffix contain no edits either. If the remaining text is short, each line is keyed by every variant with k
masked positions, where a mask replaces a character or is inserted between two. Lines that share a key are within k
edits, and all near-duplicate pairs in the bucket share a key. Linking each line to the first line with the same key
therefore yields the same connected components as comparing all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.expressions import common_prefix_length
from foldwise.llm.scratch import MaterializeFn

# Above this many masked variants, pairwise comparison is cheaper.
MAX_MASKED_VARIANTS = 8192


def find_common_affixes(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the field affixes (``frames``) and ``is_template`` flag per bucket of ``members`` (bucket, line, fields).

    Each frame holds the common ``prefix`` and ``suffix`` lengths and the maximum length between them (``varies``).
    """
    fields = members.selectExpr(
        "bucket", "line", "posexplode(fields) AS (number, field)"
    )
    texts = fields.selectExpr(
        "bucket", "number", "substr(line, field.start + 1, field.length) AS text"
    )
    exprs = {"ahead": "text", "back": "reverse(text)", "length": "length(text)"}
    min_max_exprs = [
        F.expr(f"{agg}({expr}) AS {agg}_{name}")
        for name, expr in exprs.items()
        for agg in ("min", "max")
    ]
    bounds = texts.groupBy("bucket", "number").agg(*min_max_exprs)
    # The common prefix of the lexicographic minimum and maximum is shared by all texts.
    prefix, suffix = (
        common_prefix_length(F.col(f"min_{direction}"), F.col(f"max_{direction}"))
        for direction in ("ahead", "back")
    )
    affixes = bounds.withColumn("prefix", prefix).withColumn(
        "suffix", F.least(suffix, F.expr("min_length - prefix"))
    )
    by_bucket = affixes.withColumn(
        "varies", F.expr("max_length - prefix - suffix")
    ).groupBy("bucket")
    return by_bucket.agg(
        F.expr(
            "sort_array(collect_list(struct(number, prefix, suffix, varies))) AS frames"
        ),
        F.expr(
            f"pow(sum(2 * varies + sign(varies)), {max_edits}) <= {MAX_MASKED_VARIANTS} AS is_template"
        ),
    )


def strip_common_affixes(members: DataFrame, affixes: DataFrame) -> DataFrame:
    """Return the members of the buckets in ``affixes``, with ``fields`` trimmed to their variable parts."""
    trimmed_field = "struct(field.start + frame.prefix AS start, field.length - frame.prefix - frame.suffix AS length)"
    fields = f"array_compact(zip_with(fields, frames, (field, frame) -> if(frame.varies > 0, {trimmed_field}, NULL)))"
    return (
        members.join(affixes, "bucket")
        .withColumn("fields", F.expr(fields))
        .select(members.columns)
    )


def link_by_masked_variant(
    members: DataFrame, max_edits: int, materialize: MaterializeFn
) -> DataFrame:
    """Return edges (a, b) from the lowest line id of each masked variant to the other trimmed lines that share it.

    The mask is a line feed, which never occurs in a line. Even positions are gaps and odd positions are characters.
    """
    start = "fields[0].start"
    end = "element_at(fields, -1).start + element_at(fields, -1).length"
    field_positions = f"field -> sequence(2 * (field.start - {start}), 2 * (field.start - {start} + field.length))"
    lines = members.selectExpr(
        "line_id",
        f"xxhash64(left(line, {start}), substr(line, {end} + 1)) AS frame",
        f"substr(line, {start} + 1, {end} - {start}) AS middle",
        f"flatten(transform(fields, {field_positions})) AS places",
    )
    # Apply masks from right to left so that insertions do not shift the remaining positions.
    masked = lines.distinct().withColumn("limit", F.array_max("places"))
    for _ in range(max_edits):
        candidates = masked.withColumn("place", F.explode("places")).filter(
            "place <= limit"
        )
        mask_expr = (
            r"overlay(middle PLACING '\n' FROM int(place DIV 2) + 1 FOR place % 2)"
        )
        masked = candidates.withColumns(
            {"middle": F.expr(mask_expr), "limit": F.expr("place - place % 2")}
        )
    variants = materialize(
        masked.selectExpr("line_id", "xxhash64(frame, middle) AS marking")
    ).frame
    variant_stats = variants.groupBy("marking").agg(
        F.expr("min(line_id) AS a"), F.expr("count(*) AS lines")
    )
    shared_variants = materialize(variant_stats.filter("lines > 1")).frame
    return (
        variants.join(shared_variants, "marking")
        .selectExpr("a", "line_id AS b")
        .filter("a != b")
    )
