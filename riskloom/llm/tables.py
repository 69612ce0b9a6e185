"""Loaders for corpus tables, stored as ``NAME.parquet`` in a data directory, and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.tokenizer import TextEncoder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
END_OF_DOCUMENT_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_encoder(file_name: str, tokenizer_dir: str | None = None) -> TextEncoder:
    """Load an encoder from a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(os.path.join(base_dir, file_name), END_OF_DOCUMENT_ID)
