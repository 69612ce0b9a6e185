"""Fixtures for data directories containing the corpus tables. All rows are synthetic."""

import pytest

from tests.llm.corpus import (
    make_document_rows,
    edge_case_texts,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    languages = ["en", "fr", None, "de"]
    sources = ["web", None, "books"]
    texts = [
        (*row, languages[n % 4], sources[n % 3])
        for n, row in enumerate(edge_case_texts())
    ]
    pages = [
        (1, "https://Example.NET/en/a?b#c", "<p>same</p>"),
        (1, "https://Example.NET/en/a?b#c", "<p>same</p>"),
        (2, "http://example.net", "<p>same</p>"),
        (3, "http://badexample.com/de/", None),
        (4, None, ""),
        (5, "example.net/en/", "ü" * 300_000),
        (6, "x://a.org/fr/?next=http://b.net/", "\r\n\r\n"),
        (None, "ftp://www.example.com/de/\nx", "<p>same</p>"),
    ]
    benchmark_items = [
        (10, generate_text("base", 25)),
        (9, "Two words!"),
        (9, "two"),
        (None, "la la"),
        (3, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_document_rows(texts),
        pages=pages,
        benchmark=benchmark_items,
        labels=[
            (1, 1),
            (1, 1),
            (3, 1),
            (4, 0),
            (11, 0),
            (12, 0),
            (12, 1),
            (13, None),
            (None, 0),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
