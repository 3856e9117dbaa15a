"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names the operators use internally. Every test table includes them, and they must pass through unchanged.
PASSTHROUGH_COLUMNS = (
    *"result match own_key other_key digest data words key count node row row_number document plan label".split(),
    *("_result", "Position", "with.dot"),
)

# Output column names. Every test table also includes these, with a stale value that the operator must overwrite.
COLLIDING_COLUMNS = "score kept offending licenses fingerprint spans n_words ppm ids component_id size taken epoch".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "ÉCOLE école İ K 練習 🧪\x00 end\x1f",
    "twice told",
    "twice told",
]


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate sentences and lines of random pseudowords mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mü na pe ri so tu vé".split()

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else pseudoword
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
        for _ in range(num_words)
    ).rstrip()


def junk(seed: int) -> str:
    words = generate_text(60, seed).split()
    repetitive_text = " ".join(word for word in words[:10] for _ in range(7))
    text = [
        " | ".join(words),
        "!! ".join(words[:15] * 4).upper(),
        "### ".join(words),
        repetitive_text,
    ][seed % 4]
    return text.replace(" ", "\n", seed % 5)


def make_document_table(
    texts: Iterable[str | None], ids=None, sources=None
) -> pa.Table:
    """Build a document table with IDs from 0 unless ``ids`` is given; some ``lang`` and ``n_chars`` values are null."""
    rows = [
        {
            "doc_id": ids[i] if ids else i,
            "text": text,
            "lang": "en" if i % 7 else None,
            "source": sources[i] if sources else ("web", "books", None)[i % 3],
            "n_chars": len(text) if text and i % 11 else None,
        }
        for i, text in enumerate(texts)
    ]
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in PASSTHROUGH_COLUMNS:
        table = table.append_column(name, pa.array(range(len(rows)), pa.int64()))
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array(["stale"] * len(rows), pa.string()))
    return table


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids=None, sources=None
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, ids, sources))


def collect_in_input_order(df: DataFrame, expected_count: int) -> list[dict]:
    """Collect rows in input order, asserting that each appears once with its passthrough columns unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row"])
    assert [[row[name] for name in PASSTHROUGH_COLUMNS] for row in rows] == [
        [i] * len(PASSTHROUGH_COLUMNS) for i in range(expected_count)
    ]
    assert max(Counter(df.columns).values()) == 1
    return rows
