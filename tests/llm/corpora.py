"""Small test tables for the corpus operators. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FUNCTION_WORDS = "the of and to a in is it on as".split()
SYLLABLES = "ba ker lo min ta sur pe dol ni gra ve tum".split()
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key row line bucket size shard score kept removed fingerprint rank start position words count".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of sentences in a synthetic language."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(SYLLABLES, k=rng.randint(3, 4)))
        )
        words.append(
            word.capitalize() if i % 9 == 0 else f"{word}." if i % 9 == 8 else word
        )
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Zwei WÖRTER"),
    (
        6,
        "İstanbul ΟΔΟΣ 漢字 🙂\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT}  it's <|endoftext|>\x00 12\r\n\nEnd.\n",
    ),
    (7, "\n".join(generate_text(70_000 + line, 60) for line in range(400))),
    (8, "x" * 30_000),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (10, generate_text(10, 70)),
    (10, generate_text(11, 70)),
    (None, generate_text(12, 90)),
    (None, None),
    (-(2**63), generate_text(13, 60)),
    (2**63 - 1, generate_text(13, 60)),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding n_chars and conflicting columns."""
    records = [
        {"lang": "xx", "source": None} | dict(zip(SCHEMA.names, row)) for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    return df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the set of nodes in its connected component by checking every pair."""
    components = {node: {node} for node in nodes}
    for src in components:
        for dst in components:
            if components[src] is not components[dst] and has_edge(src, dst):
                merged = components[src] | components[dst]
                components.update(dict.fromkeys(merged, merged))
    return components
