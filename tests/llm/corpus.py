"""Helpers for building synthetic test corpora, with text generated from random syllables."""

import os
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "i8",
        }
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
}
SYLLABLES = {
    "en": [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "ing",
        "ly",
        "wh",
        "sh",
        "ou",
    ],
    "de": [
        "en",
        "er",
        "ch",
        "ein",
        "ge",
        "ung",
        "sch",
        "ü",
        "ö",
        "keit",
        "zu",
        "an",
        "in",
    ],
    "fr": [
        "é",
        "ou",
        "en",
        "ai",
        "que",
        "eau",
        "oi",
        "è",
        "le",
        "ment",
        "ç",
        "re",
        "la",
    ],
    "es": [
        "ción",
        "os",
        "as",
        "ue",
        "ar",
        "ñ",
        "ll",
        "do",
        "que",
        "í",
        "la",
        "en",
        "re",
    ],
    "ru": ["ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко", "ро", "ль", "ы"],
}
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "fields",
    "text_key",
    "node",
    "size",
    "start",
    "length",
    "passages",
    "part",
    "queue",
    "ids",
    "key",
    "digest",
    "payload",
    "host",
    "rule",
    "row_id",
    "label",
    "draw",
    "rank",
    "found",
    "measures",
    "n_words",
    "n_hit",
    "Score",
    "kept",
    "a.b",
)


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    )
    return "".join(words).rstrip()


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` with placeholders unique to that combination of positions."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{hash((position, positions))}"
    return " ".join(words)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs covering nulls, duplicates, ties, unusual whitespace and a very long text."""
    base_text = generate_text("base", 120)
    french_text = generate_text("other", 90, "fr")
    return [
        (1, base_text),
        (1, base_text),
        (2, base_text.upper()),
        (3, replace_words(base_text, 60)),
        (4, None),
        (5, ""),
        (6, " \t\r\n\v\f "),
        (7, "two words"),
        (8, "TWO\n\nwords"),
        (9, "two\N{NO-BREAK SPACE}words \x00 \x1c\x85 😀 <|endoftext|>"),
        (10, french_text),
        (10, generate_text("same id", 70, "de")),
        (None, french_text),
        (None, None),
        (-(2**63), f"\t{generate_text('first', 30, 'es')} {french_text}\n"),
        (2**63 - 1, f"{generate_text('long', 20_000)} {base_text}"),
        (11, "la " * 300),
        (12, "la " * 70),
        (13, "x" * 5000),
        (14, "### 123 <|> ***"),
    ]


def make_document_rows(texts: list[tuple]) -> list[tuple]:
    """Build ``documents`` rows from (id, text) tuples with an optional language and source."""
    return [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in texts]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_documents_df(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    return make_dataframe(spark, "documents", make_document_rows(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet, adding the conflicting columns. Omitted tables are empty."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column_name, pa.repeat("extra", len(table)))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    """Return a document's expected token IDs, computed directly with the tokenizers library."""
    return [
        *_load_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@cache
def _load_tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
