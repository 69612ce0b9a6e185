"""Tests for quality metrics, rules and rule ordering. The low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import raise_error, repeat, sha2

from riskloom.llm.quality_rules import (
    RULES,
    apply_quality_rules,
    order_rules,
    plan_rule_cascade,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    split_words,
    with_conflicting_columns,
)

WORDS = generate_text("rules", 60).replace(".", "").replace(",", "").split()
LOW_QUALITY_TEXTS = {
    "many_symbols": " | ".join(WORDS),
    "odd_word_length": " ".join(word * 6 for word in WORDS),
    "repeated_lines": "\nmenu\nhome\n".join(WORDS),
    "few_letters": " 1234567 ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "bullet_list": "".join(f"- {word}\n" for word in WORDS),
    "trailing_ellipses": "…\n".join(WORDS),
    "broken_encoding": "\N{REPLACEMENT CHARACTER} ".join(WORDS),
    "placeholder_text": " ".join([*WORDS, "Lorem ipsum"]),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = edge_case_texts() + [
        (
            100 + size,
            "".join(rng.choices(["a ", "a\n", "b\t", "é# "], [9, 3, 4, 1], k=size)),
        )
        for size in range(120)
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (doc_id, "extra", *reference_quality_metrics(text)) for doc_id, text in texts
    ]
    assert to_sorted_rows(
        result_df.select("doc_id", "measures", *metric_cols)
    ) == to_sorted_rows(expected)
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark, capsys):
    clean_texts = [
        generate_text(lang, 200, lang) for lang in ("en", "de", "fr", "es", "ru")
    ]
    result_df = apply_quality_rules(
        make_documents_df(
            spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), *clean_texts]))
        )
    )
    verdicts = [
        row[1:]
        for row in sorted(result_df.select("doc_id", "failed_rule", "kept").collect())
    ]
    assert verdicts == [
        *((name, False) for name in RULES),
        *[(None, True)] * len(clean_texts),
    ]

    result_df.filter("kept").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost():
    costs = {"wide": 10, "cheap": 1, "covered": 2, "idle": 5}
    rejected = {
        "wide": set(range(8)),
        "cheap": {0, 1},
        "covered": {0, 1},
        "idle": set(),
    }
    assert order_rules(costs, rejected, n_rows=10) == [
        ("cheap", 1, 0.2),
        ("wide", 10, 0.75),
        ("covered", 2, 0.0),
        ("idle", 5, 0.0),
    ]


def test_cascade_measures_costs_and_short_circuits_on_rejection(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(200)]
    )
    rules = {
        "slow": lambda text, metrics: (
            (sha2(repeat(text, 500), 512) != "") & (metrics.n_words % 2 == 0)
        ),
        "quick": lambda _, metrics: metrics.n_words % 2 == 0,
    }
    quick, slow = plan_rule_cascade(docs_df, rules)
    assert (quick.name, quick.rejected_share, slow.rejected_share) == (
        "quick",
        0.5,
        0.0,
    )

    rules = {"all": lambda _, metrics: metrics.n_words > 0}
    rules["fatal"] = lambda text, _: raise_error(text).cast("boolean")
    assert (
        apply_quality_rules(docs_df, rules, sample_rows=0).filter("NOT kept").count()
        == 200
    )
