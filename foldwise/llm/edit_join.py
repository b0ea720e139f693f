"""Edit-distance similarity join on lines, using segment partitioning (Pass-Join: Li et al., 2011).

Each line is indexed under threshold + 1 disjoint segments, so edits within the threshold leave at least one intact.
Other lines probe the index with the substrings that could match such a segment, limited to lengths within the threshold
and to the shifts that the edits on either side of the segment allow. Only built-in functions are used.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.buckets import split_skewed_buckets
from foldwise.llm.expressions import banded_edit_distance
from foldwise.llm.scratch import MaterializeFn
from foldwise.llm.templates import (
    find_common_affixes,
    link_by_masked_variant,
    strip_common_affixes,
)
from foldwise.runtime.session import get_parallelism

BUCKET_LIMIT = 2048
# Buckets with fewer lines are compared pairwise, even if the lines follow a template.
MIN_TEMPLATE_LINES = 64
# Lengths that share this many leading bits are segmented alike, so most lines probe one index instead of several.
LENGTH_BITS = 4
# One parity bit per character hash, set if its count in the line is odd. An edit flips at most two bits.
_PARITY_MASK_SQL = "aggregate(split(line, ''), 0L, (bits, character) -> bits ^ shiftleft(1L, ascii(character) % 63))"


def find_similar_lines(
    lines: DataFrame, max_edits: int, materialize: MaterializeFn
) -> DataFrame:
    """Return the ids ``a`` and ``b`` and the ``edits`` of pairs of distinct ``lines`` (line_id, line) within ``max_edits``.

    Each pair appears once. Large groups of templated lines yield only enough pairs to preserve connectivity.
    """
    candidate_lines = materialize(
        _filter_lines_with_shared_segment(lines, max_edits, materialize).selectExpr(
            "*", f"{_PARITY_MASK_SQL} AS parities"
        )
    ).frame
    candidate_pairs = generate_candidate_pairs(candidate_lines, max_edits, materialize)
    pairs = candidate_pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    for side in "ab":
        pairs = pairs.join(
            candidate_lines.selectExpr(f"line_id AS {side}", f"line AS line_{side}"),
            side,
        )
    # Verification costs far more per byte than the joins, so AQE would give it too few tasks. The explode prevents
    # predicate pushdown from moving the filter, and with it the distance computation, back into the joins.
    edits = F.explode(
        F.array(banded_edit_distance(F.col("line_a"), F.col("line_b"), max_edits))
    )
    distances = pairs.repartition(get_parallelism(lines.sparkSession), "a", "b").select(
        "a", "b", edits.alias("edits")
    )
    return distances.filter(f"edits <= {max_edits}")


def generate_candidate_pairs(
    lines: DataFrame, max_edits: int, materialize: MaterializeFn
) -> DataFrame:
    """Return the id pairs (a, b) to verify, possibly with duplicates. ``lines`` must include a ``parities`` column.

    Template buckets are linked separately in linear time. Other oversized buckets are re-segmented on the parts of
    their lines that vary, which either shrinks them or exposes the fields of a template.
    """
    template_entries, affix_tables = [], []

    def refine_buckets(entries: DataFrame) -> DataFrame:
        refined = _explode_field_segments(entries, max_edits)
        large_buckets = materialize(
            refined.groupBy("bucket")
            .count()
            .filter(f"count >= {min(MIN_TEMPLATE_LINES, BUCKET_LIMIT)}")
        )
        if not large_buckets.rows:
            return refined
        affixes = find_common_affixes(
            refined.join(large_buckets.frame, "bucket"), max_edits
        ).join(large_buckets.frame, "bucket")
        affix_tables.append(materialize(affixes).frame)
        template_buckets = affix_tables[-1].filter(
            f"is_template AND count >= {MIN_TEMPLATE_LINES}"
        )
        if not template_buckets.isEmpty():
            template_entries.append(strip_common_affixes(refined, template_buckets))
        return refined.join(template_buckets, "bucket", "left_anti")

    initial_columns = (
        "array(struct(0 AS start, length(line) AS length)) AS fields",
        "0L AS bucket",
        "true AS indexed",
    )
    entries = refine_buckets(
        lines.selectExpr("*", "length(line) AS length", *initial_columns)
    )
    tiled = split_skewed_buckets(
        entries,
        "line_id",
        BUCKET_LIMIT,
        lambda skewed: refine_buckets(strip_common_affixes(skewed, affix_tables[-1])),
        materialize,
    )
    pairs = _join_probes_to_segments(tiled, max_edits)
    return (
        pairs.union(
            link_by_masked_variant(
                reduce(DataFrame.union, template_entries), max_edits, materialize
            )
        )
        if template_entries
        else pairs
    )


def _join_probes_to_segments(tiled: DataFrame, max_edits: int) -> DataFrame:
    """Join the probes of longer lines to the segments of shorter ones, then apply the parity and length filters."""
    line_struct_sql = "struct(length, line_id, parities)"
    index = tiled.filter("indexed").selectExpr(
        "bucket", "tile", "other_tile", f"{line_struct_sql} AS shorter"
    )
    probes = tiled.selectExpr(
        "bucket",
        "other_tile AS tile",
        "tile AS other_tile",
        f"{line_struct_sql} AS longer",
    )
    pairs = index.join(probes, ["bucket", "tile", "other_tile"]).filter(
        f"bit_count(shorter.parities ^ longer.parities) <= {2 * max_edits}"
        f" AND longer.length - shorter.length <= {max_edits} AND shorter < longer"
    )
    return pairs.selectExpr("shorter.line_id AS a", "longer.line_id AS b")


def _filter_lines_with_shared_segment(
    lines: DataFrame, max_edits: int, materialize: MaterializeFn
) -> DataFrame:
    """Keep lines that share an index bucket with another line. Most do not, and detecting that shuffles only hashes."""
    hashed = lines.selectExpr("line_id", "line", "xxhash64(line_id) AS short_id")
    initial_entries = hashed.selectExpr(
        "short_id", "line", "0L AS bucket", "true AS indexed"
    )
    entries = materialize(
        _explode_segments(initial_entries, "line", max_edits).select(
            "short_id", "bucket"
        )
    ).frame
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    ).frame.hint("shuffle_hash")
    candidate_ids = materialize(
        entries.join(shared_buckets, "bucket", "left_semi").select("short_id")
    ).frame
    return hashed.join(
        candidate_ids.hint("shuffle_hash"), "short_id", "left_semi"
    ).drop("short_id")


def _explode_field_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Apply ``_explode_segments`` to the text in a line's ``fields``, splitting each field around the probed substring.

    When two similar lines match on that substring, their remainders stay within the threshold and can be re-segmented.
    """
    text = "array_join(transform(fields, field -> substr(line, field.start + 1, field.length)), '')"
    offset = "aggregate(slice(fields, 1, number), 0, (total, earlier) -> total + earlier.length)"
    split_start, split_end = (
        f"least(greatest({bound} - {offset}, 0), field.length)"
        for bound in ("start", "start + width")
    )
    remainders_sql = f"struct(field.start AS start, {split_start} AS length), "
    remainders_sql += f"struct(field.start + {split_end} AS start, field.length - {split_end} AS length)"
    split_fields = F.expr(
        f"flatten(transform(fields, (field, number) -> array({remainders_sql})))"
    )
    return (
        _explode_segments(entries, text, max_edits)
        .withColumn("fields", split_fields)
        .select(entries.columns)
    )


def _explode_segments(entries: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Return one row per probe substring of ``text``, with ``indexed`` marking the line's own segments.

    Each substring is located by ``start`` and ``width``, and hashed into the ``bucket`` key.
    """
    lengths_sql = ", ".join(
        _truncated_length_sql(f"greatest(chars - {length_diff}, 0)")
        for length_diff in range(max_edits + 1)
    )
    # UTF-32 is fixed-width, so a substring can be sliced by offset without scanning the text.
    encoded = entries.selectExpr("*", f"encode({text}, 'UTF-32') AS rest")
    encoded = encoded.selectExpr("*", "int(length(rest) DIV 4) AS chars")
    # The line's own truncated length comes first (cut_no = 0).
    encoded = encoded.selectExpr(
        "*", f"posexplode(array_distinct(array({lengths_sql}))) AS (cut_no, cut)"
    )
    encoded = encoded.selectExpr("*", f"int(cut DIV {max_edits + 1}) AS width")
    probe_structs = []
    for segment in range(max_edits + 1):
        # At least one intact segment has no more edits than segments on either side of it. Each segment is therefore
        # anchored to the nearer end of the line and shifted by at most the number of segments on that side.
        before, after = segment, max_edits - segment
        start = (
            f"{before} * width" if before <= after else f"chars - {after + 1} * width"
        )
        shifts = range(-min(before, after), min(before, after) + 1)
        probe_structs += [
            f"struct({segment} AS segment, {shift} AS shift, {start} + {shift} AS start)"
            for shift in shifts
        ]
    probes = encoded.selectExpr(
        "*", f"inline(array({', '.join(probe_structs)}))"
    ).filter("start BETWEEN 0 AND chars - width")
    updated_columns = {
        "bucket": F.expr(
            "xxhash64(bucket, cut, segment, substr(rest, 4 * start + 1, 4 * width))"
        ),
        "indexed": F.expr("indexed AND cut_no = 0 AND shift = 0"),
    }
    return probes.withColumns(updated_columns)


def _truncated_length_sql(length: str) -> str:
    """Return SQL that truncates a length to its leading bits, giving the length to divide into segments."""
    dropped_bits = f"greatest(int(log2({length} + 0.5D)) + 1 - {LENGTH_BITS}, 0)"
    return f"shiftleft(shiftright({length}, {dropped_bits}), {dropped_bits})"
