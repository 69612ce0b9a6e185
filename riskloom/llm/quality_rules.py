"""Rule-based quality filtering as a short-circuit cascade, entirely in Spark SQL.

Evaluation stops at the first rule that rejects a document. To minimize cost, rules are ordered by
rejections per unit of cost, with both measured on a sample. The order affects only the amount of
work and which rule is reported, never whether a document is kept.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnull,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.arrays import evaluate_once, named_struct
from riskloom.llm.documents import flatten_row, row_struct

#: Predicate over a document's text and its :func:`compute_text_metrics` struct; true means reject.
Rule = Callable[[Column, Column], Column]

MIN_WORDS = 20
MAX_REPEAT_PCT = 30
REPEAT_WINDOW = 8
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

RULES: Mapping[str, Rule] = {
    "many_symbols": lambda _, metrics: 100 * metrics.n_symbols > 25 * metrics.n_words,
    "odd_word_length": lambda _, metrics: ~metrics.word_chars.between(
        2 * metrics.n_words, 12 * metrics.n_words
    ),
    "repeated_lines": lambda _, metrics: 100 * metrics.n_dup_lines
    > 50 * metrics.n_lines,
    "few_letters": lambda text, metrics: (
        100 * _count_characters(text, rf"[^{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]")
        > 40 * metrics.word_chars
    ),
    "shouting": lambda text, metrics: (
        100 * _count_characters(text, r"\p{Lu}") > 40 * metrics.word_chars
    ),
    "bullet_list": lambda text, metrics: (
        100 * _count_matches(concat(lit("\n"), text), r"\n *[-*•] ")
        > 90 * metrics.n_lines
    ),
    "trailing_ellipses": lambda text, metrics: (
        100 * _count_matches(concat(text, lit("\n")), r"(\.\.\.|…)\r?\n")
        > 30 * metrics.n_lines
    ),
    "broken_encoding": lambda text, metrics: (
        100 * _count_characters(text, r"\x{FFFD}") > metrics.word_chars
    ),
    "placeholder_text": lambda text, _: text.rlike("(?i)lorem ipsum"),
}


class RuleProfile(NamedTuple):
    """A rule's evaluation time per document and its rejection rate among documents that reach it."""

    name: str
    nanoseconds: float
    rejected_share: float


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add the :func:`compute_text_metrics` fields, ``base_failed``, ``failed_rule`` and ``kept``.

    Existing columns with these names are replaced. A document fails the base check if it has fewer
    than 20 words or over 30% of its words are in repeated n-grams, so null and empty texts fail.
    The remaining documents are evaluated against ``rules`` in :func:`plan_rule_cascade` order, and
    ``failed_rule`` is the first rule that rejects the document. Each row is evaluated on its text
    alone. Empty input produces empty output.
    """
    cascade = when(_fails_base_check(col("measures")), lit(None).cast("string"))
    for profile in plan_rule_cascade(docs, rules, sample_rows):
        cascade = cascade.when(
            rules[profile.name](_text_or_empty(), col("measures")), profile.name
        )
    evaluated = _with_text_metrics(docs).withColumn("failed_rule", cascade)
    base_failed = _fails_base_check(col("measures"))
    fields = struct(
        "measures.*",
        base_failed.alias("base_failed"),
        "failed_rule",
        (~base_failed & isnull("failed_rule")).alias("kept"),
    )
    return flatten_row(evaluated.select("row", fields.alias("fields")))


def plan_rule_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> list[RuleProfile]:
    """Order the rules by profiling each on a sample of about ``sample_rows`` documents.

    Each rule is timed on the executor immediately before and after evaluation, which excludes scan
    time and job startup. Timings are noisy, so closely ranked rules may change order between runs.
    """
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    base_passed = _with_text_metrics(sample).filter(~_fails_base_check(col("measures")))
    trials = base_passed.select(
        *(_time_rule(rule) for rule in rules.values())
    ).collect()
    # Discard the slowest 1% of timings to exclude garbage collection pauses.
    n_retained = len(trials) - len(trials) // 100
    costs, rejected = {}, {}
    for rule_index, name in enumerate(rules):
        timings = sorted(row[rule_index].nanoseconds for row in trials)[:n_retained]
        costs[name] = max(sum(timings) / max(len(timings), 1), 1.0)
        rejected[name] = {
            row_index for row_index, row in enumerate(trials) if row[rule_index].rejects
        }
    return order_rules(costs, rejected, len(trials))


def order_rules(
    costs: Mapping[str, float], rejected: Mapping[str, set[int]], n_rows: int
) -> list[RuleProfile]:
    """Greedily order rules by remaining rows rejected per unit cost, breaking ties by lowest cost."""
    remaining_rows, pending_rules, profiles = (
        set(range(n_rows)),
        sorted(costs, key=costs.get),
        [],
    )
    while pending_rules:
        name = max(
            pending_rules,
            key=lambda rule: len(rejected[rule] & remaining_rows) / costs[rule],
        )
        rejection_rate = len(rejected[name] & remaining_rows) / max(
            len(remaining_rows), 1
        )
        profiles.append(RuleProfile(name, costs[name], rejection_rate))
        remaining_rows -= rejected[name]
        pending_rules.remove(name)
    return profiles


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_metrics(parsed: Column) -> Column:
        metrics = {
            "n_words": size(parsed.words),
            "word_chars": length(concat_ws("", parsed.words)),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_lines": size(parsed.lines),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": evaluate_once(parsed.words, _count_repeated_words),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in metrics.items()}
        )

    return evaluate_once(named_struct(words=words, lines=lines), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared as strings only in the few texts where two of them have the same hash.
    """
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    ngrams = transform(
        starts,
        lambda start: named_struct(
            text=concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)), at=start
        ),
    )

    def filter_repeated(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, index: (ngram.text == get(sorted_ngrams, index - 1).text)
            | (ngram.text == get(sorted_ngrams, index + 1).text),
        )

    def add_coverage(acc: Column, start: Column) -> Column:
        n_new_words = least(start - acc.previous, lit(REPEAT_WINDOW))
        return named_struct(total=acc.total + n_new_words, previous=start)

    repeat_starts = sort_array(evaluate_once(sort_array(ngrams), filter_repeated).at)
    coverage = aggregate(
        repeat_starts,
        named_struct(total=lit(0), previous=lit(-REPEAT_WINDOW)),
        add_coverage,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(coverage.total)
    )


def _with_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, with its text metrics in ``measures``.

    The metrics are emitted by a generator (``explode``) so that filter pushdown cannot recompute them.
    """
    metrics = explode(array(compute_text_metrics(_text_or_empty())))
    return docs.select(row_struct()).select("row", metrics.alias("measures"))


def _text_or_empty() -> Column:
    return coalesce(col("row.text").cast("string"), lit(""))


def _fails_base_check(metrics: Column) -> Column:
    is_repetitive = 100 * metrics.n_repeat_words > MAX_REPEAT_PCT * metrics.n_words
    return (metrics.n_words < MIN_WORDS) | is_repetitive


def _time_rule(rule: Rule) -> Column:
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    is_rejected = rule(_text_or_empty(), col("measures"))
    return evaluate_once(
        nano_time,
        lambda start: named_struct(rejects=is_rejected, nanoseconds=nano_time - start),
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return (length(text) - length(regexp_replace(text, character_class, ""))).cast(
        "long"
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")
