"""Test document builders. All texts are synthetic, including the garbled and abusive ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.definitions import get_sql_definition

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bucket chunk component_id copies count digest draw fingerprint ids kept key label least license n_tokens n_words
    number pattern place row rows score shard size sources start template toxic words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two words",
    "  leading, inner   and trailing blanks  ",
    "it's we'll 'S don't'' a'b 12,345.67 x1y2",
    "a<|endoftext|>b   <|endoftext|> <|endoftext <s></s><unk>",
    "é è ß à   \u0085 x    　  y   z\x1c \x0b\x0c\x00 w",
    "日本語のテキスト😀 한국어 문장 हिन्दी वाक्य \U000e0041 İSTANBUL ǅ",
    "line\nline\n\nline\r\nother line\nline\n",
    "a" * 3000,
    " " * 700 + "-" * 700,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words, about 30 words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int, words: int = 120) -> str:
    return "\n".join(
        " ".join(f"{word.upper()}$$$" for word in line.split())
        for line in prose(seed, words).split("\n")
    )


def toxic_prose(seed: int, toxic_words: Sequence[str], words: int = 120) -> str:
    """Generate prose with one of `toxic_words` inserted after every 20th word."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    return " ".join(
        f"{token} {rng.choice(toxic_words)}" if index % 20 == 3 else token
        for index, token in enumerate(tokens)
    )


def random_strings(count: int, alphabet: Sequence[str], longest: int = 30) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(count)
    ]


def table(rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text` and optionally `lang` and `source`.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """
    return spark.createDataFrame(table(rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own"))
    )


def write_corpus(
    directory: Path,
    docs: Iterable = (),
    labels: Iterable = (),
    embeddings: Iterable = (),
) -> str:
    tables = {
        "documents": table(docs),
        "labels": table(labels, LABELS_SCHEMA),
        "embeddings": table(embeddings, EMBEDDINGS_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def read_corpus_table(corpus_path: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as tuples, sorted by the first column."""
    arrow_table = pq.read_table(
        f"{corpus_path}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*arrow_table.to_pydict().values()))


def reference_rows(query, corpus_path: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_path}/{name}.parquet'"
            )
        return sorted(connection.sql(get_sql_definition(query)).fetchall())
