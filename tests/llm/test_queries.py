"""Tests for the named queries on the sample corpus, an edge-case corpus and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from riskloom.llm import __main__ as command_line
from riskloom.llm import queries
from riskloom.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import reference_token_ids, read_rows, run_sql

QUERIES_WITH_SQL = [
    "near_duplicates",
    "repeated_passages",
    "url_verdicts",
    "benchmark_overlap",
    "archived_pages",
    "quality_verdicts",
]
QUERIES = [
    *QUERIES_WITH_SQL,
    "document_languages",
    "token_files",
    "packed_pieces",
    "quality_scores",
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_corpus, empty_corpus):
    return {"sample": sample_dir, "odd": odd_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def result_of(spark, folders):
    """Run all queries concurrently, since planning dominates the runtime of small queries."""

    def run_query(query, data_dir):
        return getattr(queries, query)(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query, corpus): pool.submit(run_query, query, data_dir)
            for query in QUERIES
            for corpus, data_dir in folders.items()
        }
    return lambda query, corpus="sample": futures[query, corpus].result()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, folders, query, corpus):
    actual = result_of(query, corpus)
    expected = run_sql(folders[corpus], queries.get_query_sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_same_columns_and_no_rows(result_of, query):
    empty_result = result_of(query, "empty")
    sample_result = result_of(query)
    assert (empty_result.num_rows, empty_result.schema.names) == (
        0,
        sample_result.schema.names,
    )


@pytest.mark.parametrize(
    "query", ["document_languages", "token_files", "quality_scores"]
)
def test_every_edge_case_row_has_non_null_result(result_of, odd_corpus, query):
    result = result_of(query, "odd")
    assert_same_rows(
        result.select(["doc_id"]), read_rows(odd_corpus, "documents", "doc_id")
    )
    assert not any(column.null_count for column in result.drop_columns("doc_id"))


def test_language_accuracy_on_held_out_documents(result_of, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    is_correct = []
    for doc_id, held_out, lang, score in to_sorted_rows(
        result_of("document_languages")
    ):
        assert held_out == (assign_fold(doc_id, 5) == 0) and 0 <= score <= 1
        is_correct += [lang == labels[doc_id]] * held_out
    assert np.mean(is_correct) > 0.97


def test_quality_accuracy_on_held_out_documents(result_of, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    is_correct = []
    for doc_id, held_out, score, predicted in to_sorted_rows(
        result_of("quality_scores")
    ):
        assert held_out == (assign_fold(doc_id, 4) == 2) and predicted == (score >= 0.7)
        is_correct += [predicted == labels.get(doc_id)] * (
            held_out and doc_id in labels
        )
    assert np.mean(is_correct) > 0.95


def test_quality_rules_keep_good_documents_and_reject_bad_ones(result_of, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    verdicts = result_of("quality_verdicts").to_pandas().query("~base_failed")
    pass_rate = verdicts.kept.groupby(verdicts.doc_id.map(labels)).mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1


def test_token_files_match_reference_token_ids(result_of, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(result_of("token_files"), expected)


def test_packed_pieces_cover_each_document_and_fill_each_sequence(
    result_of, sample_dir
):
    pieces = (
        result_of("packed_pieces").to_pandas().sort_values(["sequence_id", "offset"])
    )
    global_offsets = 4096 * pieces.sequence_id + pieces.offset
    assert (global_offsets + pieces.length == pieces.length.cumsum()).all()
    assert (pieces.offset + pieces.length <= 4096).all()
    by_document = pieces.groupby("doc_id")
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(WORD_TOKENIZER, text)
        start = 0
        for piece in by_document.get_group(doc_id).itertuples():
            expected = start, checksum(ids[start : start + piece.length]), len(ids)
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == expected
            start += piece.length
        assert start == len(ids)


def test_query_runs_from_command_line(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    save_dir = str(tmp_path / "saved")
    archive_dir = tmp_path / "archive"
    command_line.main(
        ["archived_pages", odd_corpus, "--save", save_dir, "--output", str(archive_dir)]
    )
    assert spark.read.parquet(save_dir).count() == 8 and list(
        archive_dir.glob("bundles/*.warc.zst")
    )
