"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.minhash import CirculantMinHash, compute_shingle_sets
from riskloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    replace_words,
    edge_case_texts,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_near_duplicates(texts):
    shingle_sets = [get_shingles(text) for _, text in texts]
    clusters = [{index} for index in range(len(texts))]
    eligible_indices = [
        index
        for index, (doc_id, _) in enumerate(texts)
        if doc_id is not None and shingle_sets[index]
    ]
    for i, j in combinations(eligible_indices, 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    min_ids = [min(texts[index][0] for index in members) for members in clusters]
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for (doc_id, _), shingles, root in zip(texts, shingle_sets, min_ids)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_signature_values_are_minimums_under_circular_shifts():
    minhash = CirculantMinHash(bands=4, rows_per_band=3, universe_bits=10)
    shingles, offsets = compute_shingle_sets(
        pa.array([generate_text(1, 600), "short"]), 5
    )
    initial_permutation, circulant_permutation = minhash.permutations()
    signatures = minhash.signatures(shingles, offsets)
    for signature, doc_shingles in zip(signatures, np.split(shingles, offsets[1:])):
        positions = initial_permutation[doc_shingles >> 54]
        assert signature.tolist() == [
            np.roll(circulant_permutation, k)[positions].min() for k in range(1, 13)
        ]


def test_signature_and_bucket_collision_rates_follow_jaccard_similarity():
    starts = range(0, 300_000, 1000)
    texts = [
        make_numbered_words(start + shift, start + shift + 144)
        for start in starts
        for shift in (0, 20)
    ]
    minhash = CirculantMinHash()
    shingle_sets = compute_shingle_sets(pa.array(texts), 5)
    signatures = minhash.signatures(*shingle_sets)
    buckets = minhash.buckets(*shingle_sets)
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.01
    )
    assert (buckets[0::2] == buckets[1::2]).mean() == pytest.approx(0.75**5, abs=0.015)
    assert (buckets[0::2] == buckets[1::2]).any(axis=1).all()
    assert minhash.miss_probability(0.75) < 1e-6


def test_clusters_edge_cases_transitive_chains_and_threshold_pairs(spark):
    chain = [
        make_numbered_words(8 * step, 8 * step + 100)
        for step in random.Random(1).sample(range(25), 25)
    ]
    at_threshold = [make_numbered_words(1000, 1104), make_numbered_words(1000, 1079)]
    below_threshold = [make_numbered_words(2000, 2104), make_numbered_words(2000, 2078)]
    texts = [
        *edge_case_texts(),
        *enumerate([*chain, *at_threshold, *below_threshold], 100),
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert to_sorted_rows(clusters_df.drop("text_key")) == to_sorted_rows(
        reference_near_duplicates(texts)
    )
    retained_df = clusters_df.filter("kept AND doc_id BETWEEN 100 AND 200").select(
        "doc_id"
    )
    assert to_sorted_rows(retained_df) == [(100,), (125,), (127,), (128,)]


def test_finds_all_pairs_missed_by_hub_comparison(spark):
    """A two-position hash universe puts all documents in one LSH bucket, so they share one hub."""
    rng = random.Random(2)
    common_prefix = generate_text("common", 60)
    originals = [
        f"{common_prefix} {generate_text(seed, rng.randint(5, 60))}"
        for seed in range(30)
    ]
    copies = [
        replace_words(text, *rng.sample(range(65), n))
        for text in originals
        for n in (1, 2, 3)
    ]
    texts = list(enumerate(rng.sample(originals + copies, 110)))
    single_bucket_minhash = CirculantMinHash(bands=1, rows_per_band=1, universe_bits=1)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), minhash=single_bucket_minhash
    )
    assert to_sorted_rows(clusters_df.drop("text_key")) == to_sorted_rows(
        reference_near_duplicates(texts)
    )


def test_comparison_count_is_linear_for_skewed_clusters(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text("hot", 150)
    footer = generate_text("footer", 100)
    copies = [
        replace_words(original, *rng.sample(range(150), 1 + n % 3)) for n in range(400)
    ]
    unrelated = [f"{generate_text(seed, 40)} {footer}" for seed in range(400)]
    texts = [original, *copies, *unrelated]
    verify_pairs = near_duplicates._confirmed
    pair_counts = []

    def verify_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_pairs_spy)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert sorted(row.doc_id for row in clusters_df.filter("kept").collect()) == [
        0,
        *range(401, 801),
    ]
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 80)
    texts = [
        (5, text),
        *[(2, replace_words(text, 0))] * 2,
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_rows(deduped_df) == to_sorted_rows(
        docs_df.filter("doc_id IS DISTINCT FROM 5").distinct()
    )
