"""Quality rules: length, repetition, and how far a text's make-up diverges from that of its language.

A text has two histograms: its characters by class, and its words over the commonest words of its language, with one
more bin for all others. A language's reference is the median share of each bin over all its documents, which junk
cannot shift as long as it is the minority. Only built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import AMPLE_BYTES_PER_CORE
from foldwise.llm.expressions import jensen_shannon_distance, let
from foldwise.llm.scratch import scratch_tables, store
from foldwise.operators.lookup import lookup_join
from foldwise.operators.ranking import top_n_per_group
from foldwise.runtime.session import repartition_if_small
from foldwise.runtime.workspace import checkpoint_with_stats

# In Java this is everything but a space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# The classes of characters besides white space, letters that are not capitals, and all remaining ones.
TRACKED_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}""")
_UNTRACKED_CHARS_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
REPEAT_WINDOW = 3
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits on Jensen-Shannon distances lie between 0 and 1.

    A histogram of few items strays from its source by chance, so each limit is widened by ``noise_allowance`` times
    the divergence that is expected of a sample of so many words. Texts below ``min_words`` are not measured at all.
    A language with fewer than ``min_reference_documents`` is measured against the characters of the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_character_distance: float = 0.16
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0
    min_reference_documents: int = 10


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Counts, distances and the verdict for every row of ``documents`` (doc_id, text, lang).

    - n_words, word_chars and n_symbols count words (separated by ASCII white space), their code points, and symbols.
    - n_dup_lines counts the lines with a word that equal an earlier line.
    - n_repeat_words counts the words that lie in a window of three which the text has more than once.
    - base_failed says that the text is too short or too repetitive.
    - character_distance and word_distance are null where the guards of ``rules`` rule out a measurement.
    - kept is false if the base failed or a distance is above its limit.

    A null text counts as an empty one, and so fails. Documents without a language could be in any, so they share one
    reference for characters and have none for words. Words that are equally common rank alphabetically. Repeated rows
    and null ids are judged like other rows, and texts may have any length. An empty table gives no rows, and other
    columns are not read.
    """
    with scratch_tables(documents.sparkSession) as scratch:
        judged = _apply_quality_rules(
            scratch(
                _profile_documents(documents, F.col("doc_id").cast("bigint"), rules)
            ).frame,
            rules,
        )
        base = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        )
        return store(
            judged.selectExpr(
                "row AS doc_id", *base, "kept", "character_distance", "word_distance"
            )
        ).frame


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Each is stored beside its profile, so the verdict is a filter of the next scan and no text is shuffled.
    """
    profiles = store(_profile_documents(documents, F.struct("*"), rules)).frame
    return _apply_quality_rules(profiles, rules).filter("kept").select("row.*")


def _profile_documents(
    documents: DataFrame, row: Column, rules: QualityRules
) -> DataFrame:
    """Every document's counts and histograms, with what the caller wants to keep of its ``row``."""
    strings = (
        F.expr(f"coalesce(string({name}), '') AS {name}") for name in ("lang", "text")
    )
    texts = repartition_if_small(
        documents.select(row.alias("row"), *strings), AMPLE_BYTES_PER_CORE
    )
    return _compute_text_profiles(
        lookup_join(
            texts,
            checkpoint_with_stats(_find_common_words(texts, rules.common_words)),
            "lang",
            "left",
        ),
        rules,
    )


def _apply_quality_rules(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    pooled = (
        _compute_reference_distributions(profiles.withColumn("lang", F.lit("")), rules)
        .select("character_reference")
        .collect()
    )
    references = F.coalesce(
        "character_reference", *(F.lit(shares) for [shares] in pooled)
    )
    compared = lookup_join(
        profiles,
        checkpoint_with_stats(_compute_reference_distributions(profiles, rules)),
        "lang",
        "left",
    )
    compared = compared.withColumn("character_reference", references)
    kept = ~F.col("base_failed")
    for kind, limit in (
        ("character", rules.max_character_distance),
        ("word", rules.max_word_distance),
    ):
        counts = F.col(f"{kind}_counts")
        distance = jensen_shannon_distance(
            _normalize_counts(counts), _normalize_counts(F.col(f"{kind}_reference"))
        )
        compared = compared.withColumn(
            f"{kind}_distance", F.when(F.col("n_words") >= rules.min_words, distance)
        )
        chance = F.try_divide(F.size(counts) - 1, 8 * F.ln(F.lit(2)) * F.col("n_words"))
        within = (
            F.col(f"{kind}_distance") ** 2 <= limit**2 + rules.noise_allowance * chance
        )
        kept &= F.coalesce(within, F.lit(True))
    return compared.withColumn("kept", kept)


def _split_words(text: str) -> Column:
    """Splitting at one plain character needs no regular expression, and is much faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _find_common_words(texts: DataFrame, count: int) -> DataFrame:
    """Per language, a list of the unpunctuated words that the most documents have; repetition cannot push one up."""
    words = texts.filter("lang != ''").select(
        "lang", F.explode(F.array_distinct(_split_words("text"))).alias("word")
    )
    counted = (
        words.filter("NOT contains(word, ',') AND NOT contains(word, '.')")
        .groupBy("lang", "word")
        .count()
    )
    ranked = top_n_per_group(counted, ["lang"], [F.desc("count"), "word"], count)
    return ranked.groupBy("lang").agg(
        F.expr("array_join(sort_array(collect_list(word)), ',') AS common_words")
    )


def _compute_text_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    # Most characters are unmarked, so one pass removes those and the other classes are counted in what is left.
    parts = texts.withColumns(
        {
            "words": _split_words("text"),
            "marked": F.regexp_replace("text", _UNTRACKED_CHARS_PATTERN, ""),
        }
    )
    words = F.col("words")
    n_words = F.size("words").cast("bigint")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = parts.withColumn("codes", _sorted_window_codes(words)).select(
        "row",
        "lang",
        n_words.alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count("marked", F.lit(SYMBOL_PATTERN))
        .cast("bigint")
        .alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(words, F.col("codes")).alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        F.length("marked").alias("n_marked"),
        F.array(
            *(
                F.length(F.regexp_replace("marked", f"[^{kind}]+", ""))
                for kind in TRACKED_CHAR_CLASSES
            )
        ).alias("classes"),
        _count_occurrences(words, F.col("common_words")).alias("common"),
    )
    classes = F.col("classes")
    common = F.col("common")
    unmarked = [F.expr("n_chars - word_chars"), F.expr("word_chars - n_marked")]
    histograms = {
        "base_failed": F.expr(
            f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        ),
        "character_counts": F.concat(
            classes, F.array(F.col("n_marked") - _sum_counts(classes), *unmarked)
        ),
        "word_counts": F.concat(
            common, F.array(F.col("n_words") - _sum_counts(common))
        ),
    }
    return counted.withColumns(histograms).drop(
        "n_chars", "n_marked", "classes", "common"
    )


def _count_occurrences(words: Column, wanted: Column) -> Column:
    """How often each word of the comma-separated list ``wanted`` occurs."""

    def count(places: Column) -> Column:
        listed = F.split(wanted, ",")
        return F.transform(
            listed,
            lambda _, place: F.size(places) - F.size(F.array_remove(places, place + 1)),
        )

    return let(
        F.array_remove(F.transform(words, lambda word: F.find_in_set(word, wanted)), 0),
        count,
    )


def _sorted_window_codes(words: Column) -> Column:
    """One number per window, a checksum of its words above its start. Sorting those is cheap even for long texts."""

    def codes(checksums: Column) -> Column:
        n_windows = F.greatest(F.size(checksums) - REPEAT_WINDOW + 1, F.lit(0))
        mixed, *later = (
            F.slice(checksums, 1 + step, n_windows) for step in range(REPEAT_WINDOW)
        )
        for following in later:
            mixed = F.zip_with(
                mixed,
                following,
                lambda so_far, more: F.shiftleft(so_far, 1).bitwiseXOR(more),
            )
        return F.transform(
            mixed,
            lambda checksum, start: F.shiftleft(checksum, _START_BITS).bitwiseOR(start),
        )

    return F.sort_array(let(F.transform(words, F.crc32), codes))


def _count_repeated_words(words: Column, codes: Column) -> Column:
    """Only the windows that share their checksum with another one are compared word for word."""

    def spelled_out(code: Column) -> Column:
        start = code.bitwiseAND(2**_START_BITS - 1).cast("int")
        # Inside a lambda, a slice would copy all words of the text for every window.
        window = F.concat_ws(
            " ", *(words[start + step] for step in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("text"), start.alias("start"))

    suspects = F.transform(
        _find_adjacent_duplicates(
            codes, lambda code: F.shiftright(code, _START_BITS), lambda code: code
        ),
        spelled_out,
    )
    starts = let(
        F.sort_array(suspects),
        lambda windows: _find_adjacent_duplicates(
            windows, itemgetter("text"), itemgetter("start")
        ),
    )
    covered = F.flatten(
        F.transform(
            starts,
            lambda start: F.array(*(start + step for step in range(REPEAT_WINDOW))),
        )
    )
    return F.size(F.array_distinct(covered)).cast("bigint")


def _find_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column], number: Callable[[Column], Column]
) -> Column:
    """The ``number`` of each element of a sorted array whose ``key`` equals that of a neighbour."""

    def has_twin(element: Column, place: Column) -> Column:
        before, after = (
            key(F.get(ordered, place + step)) == key(element) for step in (-1, 1)
        )
        return before | after

    return F.transform(F.filter(ordered, has_twin), number)


def _compute_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Per language and histogram, the median shares. Rounded shares bound what an exact median has to remember."""
    usable = profiles.filter("NOT base_failed")
    medians = []
    for kind, bins in (
        ("character", len(TRACKED_CHAR_CLASSES) + 3),
        ("word", rules.common_words + 1),
    ):
        usable = usable.withColumn(
            f"{kind}_shares", _normalize_counts(F.col(f"{kind}_counts"))
        )
        shares = F.array_compact(
            F.array(
                *(
                    F.median(F.round(F.get(f"{kind}_shares", bin), 4))
                    for bin in range(bins)
                )
            )
        )
        medians.append(
            F.when(F.array_max(shares) > 0, shares).alias(f"{kind}_reference")
        )
    references = usable.groupBy("lang").agg(F.expr("count(*) AS documents"), *medians)
    return references.filter(f"documents >= {rules.min_reference_documents}").drop(
        "documents"
    )


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _sum_counts(counts),
        lambda total: F.when(
            total > 0, F.transform(counts, lambda count: count / total)
        ),
    )
