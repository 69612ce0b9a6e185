"""End-to-end tests that the packed output reflects every stage and leaves clean documents unchanged."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from riskloom.llm.tables import DOCUMENT_COLUMNS, WORD_TOKENIZER, read_corpus_table
from riskloom.workspace import get_shared_dir
from tests.compare import to_sorted_rows
from tests.failures import Interrupted
from tests.llm.corpus import (
    make_document_rows,
    replace_words,
    reference_token_ids,
    generate_text,
    write_corpus,
)

LEAST, GREATEST = -(2**63), 2**63 - 1


def test_removes_only_injected_bad_data(spark, tmp_path):
    languages = ["en", "de", "fr", "es"]
    clean_texts = {
        doc_id: generate_text(doc_id, 150, languages[doc_id % 4])
        for doc_id in range(40)
    }
    passage = " ".join(clean_texts[8].split()[20:90])
    unique_text = generate_text("own", 100)
    benchmark_text = generate_text("item", 20)
    bad_texts = {
        50: "1234 5678 !?",
        51: None,
        52: clean_texts[0],
        53: replace_words(clean_texts[4], 10, 90),
        54: f"{unique_text} {passage}",
        55: passage,
        56: f"{generate_text('leak', 100)} {benchmark_text}",
    }
    texts = [
        (n, text, languages[n % 4], f"source {n % 3}")
        for n, text in clean_texts.items()
    ]
    texts += [(doc_id, text, "en", None) for doc_id, text in bad_texts.items()]
    data_dir = write_corpus(
        tmp_path, documents=make_document_rows(texts), benchmark=[(1, benchmark_text)]
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    expected_texts = clean_texts | {54: unique_text}
    assert tokens_by_doc == {
        doc_id: reference_token_ids(WORD_TOKENIZER, text)
        for doc_id, text in expected_texts.items()
    }
    assert not list(Path(get_shared_dir(spark)).glob("pipeline-*"))


def test_intermediate_table_is_deleted_after_next_write_or_stage_failure(
    spark, odd_corpus, monkeypatch
):
    def list_intermediate_tables():
        return [
            path.name.split("-")[1]
            for path in Path(get_shared_dir(spark)).glob("pipeline-*")
        ]

    def fake_stage(_, docs_df, __):
        snapshots.append((list_intermediate_tables(), docs_df.count()))
        if len(snapshots) == 4:
            raise Interrupted
        return docs_df.select(*DOCUMENT_COLUMNS)

    snapshots = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fake_stage) for name in "abcde"]
    )
    with pytest.raises(Interrupted):
        corpus_pipeline.run(spark, odd_corpus)
    assert (
        snapshots == [([], 20), (["a"], 20), (["b"], 20), (["c"], 20)]
        and not list_intermediate_tables()
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_corpus):
    def run_stage(stage):
        return stage(
            spark, read_corpus_table(spark, odd_corpus, "documents"), odd_corpus
        ).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_stage, stage)
            for name, stage in corpus_pipeline.STAGES
        }


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            "near_dedup",
            [1, 4, 5, 6, 7, 9, 10, 10, 11, 13, 14, None, None, LEAST, GREATEST],
        ),
        ("substring_dedup", [1, 1, *range(2, 12), 13, 14, None, None, LEAST, GREATEST]),
        ("decontamination", [4, 5, 6, 9, 10, 10, 13, 14, None, None, LEAST]),
    ],
)
def test_cleaning_stage_handles_edge_cases(on_odd_rows, stage, kept):
    docs = on_odd_rows[stage].result()
    assert tuple(docs.schema.names) == DOCUMENT_COLUMNS
    assert to_sorted_rows(docs.select(["doc_id"])) == to_sorted_rows(
        (doc_id,) for doc_id in kept
    )
    assert all(row["n_chars"] == len(row["text"] or "") for row in docs.to_pylist())


def test_language_id_and_packing_handle_edge_cases(on_odd_rows):
    filtered_docs, pieces = (
        on_odd_rows[stage].result() for stage in ("language_id", "packing")
    )
    assert tuple(filtered_docs.schema.names) == DOCUMENT_COLUMNS
    assert (
        not {4, 5, 6, 14} & set(filtered_docs["doc_id"].to_pylist())
        and filtered_docs.num_rows
    )
    assert pieces["start"].to_pylist().count(0) == 20
