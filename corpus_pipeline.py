"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last return only the columns of the ``documents`` table. Empty input produces empty output. See
the operator docstrings for how nulls, ties and duplicate rows are handled.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.language import filter_by_language, train_language_model
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.queries import describe_pieces
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.tables import (
    DOCUMENT_COLUMNS,
    WORD_TOKENIZER,
    load_encoder,
    read_corpus_table,
)
from riskloom.session import build_session
from riskloom.workspace import ScratchDir, new_run_dir, store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the languages in the ``lang`` column.

    This includes null texts and texts with no letters. A null ``lang`` alone does not drop a row.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Texts that had no words pass through unchanged.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    retained_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus mixture.

    Returns the pieces of each sequence with their token ids.
    """
    return describe_pieces(pack_documents(docs, load_encoder(WORD_TOKENIZER)))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    The final table is written to ``output``, which defaults to a new path in the shared directory.
    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ExitStack() as current_stack:
        for name, stage in cleaning_stages:
            previous_stack = current_stack.pop_all()
            with previous_stack:
                scratch = current_stack.enter_context(
                    ScratchDir(spark, f"pipeline-{name}")
                )
                docs = scratch.store(stage(spark, docs, sf_dir))
        return store(
            last_stage(spark, docs, sf_dir), output or new_run_dir(spark, "packed")
        )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output", help="the new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
