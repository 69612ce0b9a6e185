"""Named queries that each run one corpus operator over a full table and return per-row results.

Queries expressible in SQL have a DuckDB equivalent in ``sql/NAME.sql``; tests compare the two.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from riskloom.llm.decontamination import find_benchmark_overlap
from riskloom.llm.documents import assign_fold
from riskloom.llm.language import identify_languages, train_language_model
from riskloom.llm.near_duplicates import cluster_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_model import score_quality, train_quality_model
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    load_encoder,
    read_corpus_table,
)
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from riskloom.llm.warc import read_archive, write_archive
from riskloom.workspace import new_run_dir

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
GOOD_QUALITY_SCORE = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(_documents(spark, data_dir)).drop("text_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = _documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 5) == 0
    model = train_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _null_safe_flag(held_out, "held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and summarize each document's token ids."""
    output = output or new_run_dir(spark, "token-files")
    write_token_files(
        _read_texts(spark, data_dir),
        load_encoder(BYTE_TOKENIZER, tokenizer_dir),
        output,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", _ids_checksum()
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences with a proportional source mix and return each piece's position."""
    encoder = load_encoder(WORD_TOKENIZER, tokenizer_dir)
    return describe_pieces(pack_documents(_documents(spark, data_dir), encoder)).drop(
        "ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 25% ``held_out`` split from training."""
    docs = _read_texts(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id", _null_safe_flag(held_out, "held_out"), "score", predicted
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    output = output or new_run_dir(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), output)
    records = read_archive(spark, output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    # Skip single spaces to avoid a replacement at nearly every word.
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(_read_texts(spark, data_dir))
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept")


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with a checksum of their token ids so that readers can verify them."""
    position_columns = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", _ids_checksum(), *position_columns, "source", "ids"
    )


def get_query_sql(name: str) -> str:
    """Return the SQL for a named query. It expects views with the same names as the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir).select("doc_id", "text")


def _null_safe_flag(condition: Column, name: str) -> Column:
    return coalesce(condition, lit(False)).alias(name)


def _ids_checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
