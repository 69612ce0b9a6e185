"""Tests that parallel packing matches a sequential deficit round-robin and preserves the source mixture."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.round_robin import TOKEN_SCALE, RoundRobinScheduler, compute_quanta
from riskloom.llm.tables import WORD_TOKENIZER, load_encoder
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(WORD_TOKENIZER)


def reference_token_stream(totals, weights, window):
    """Return each token's (queue, offset) by simulating round-robin with explicit deficit counters."""
    sent = [0] * len(totals)
    deficits = [0] * len(totals)
    stream = []
    backlogs = [total * TOKEN_SCALE for total in totals]
    while sent != totals:
        quanta = compute_quanta(weights, backlogs, window)
        n_drained = backlogs.count(0)
        while backlogs.count(0) == n_drained:
            for queue, total in enumerate(totals):
                deficits[queue] += quanta[queue]
                while deficits[queue] >= TOKEN_SCALE and sent[queue] < total:
                    stream.append((queue, sent[queue]))
                    sent[queue] += 1
                    deficits[queue] -= TOKEN_SCALE
                backlogs[queue] = max(
                    (total - sent[queue]) * TOKEN_SCALE - deficits[queue], 0
                )
    return stream


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def count_tokens_by_sequence(pieces):
    counts = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == counts[piece.sequence_id].total()
        counts[piece.sequence_id][piece.source] += piece.length
    assert list(counts) == list(range(len(counts)))
    return list(counts.values())


@pytest.mark.parametrize("seed", range(25))
def test_scheduler_matches_sequential_reference_for_any_token_range(seed):
    rng = random.Random(seed)
    totals = rng.choices([0, 1, 5, 60, 400], k=rng.randint(1, 6))
    weights = rng.choices([0, 0.01, 1, 2.5, 7], k=len(totals)) if seed % 2 else totals
    window = rng.choice([1, 3, 16, 50])
    scheduler = RoundRobinScheduler(totals, weights, window)
    placements = {}
    for queue, total in enumerate(totals):
        for start, end in pairwise(
            sorted({0, total, *rng.choices(range(total + 1), k=3)})
        ):
            piece_starts, positions = scheduler.place(queue, np.array([start, end]))
            for (piece_start, piece_end), position in zip(
                pairwise([*piece_starts, end]), positions
            ):
                assert (
                    position // window
                    == (position + piece_end - piece_start - 1) // window
                )
                placements |= {
                    position + n: (queue, piece_start + n)
                    for n in range(piece_end - piece_start)
                }
    assert placements == dict(
        enumerate(reference_token_stream(totals, weights, window))
    )


def test_each_token_is_packed_exactly_once_regardless_of_partitioning(
    spark, encoder, configure
):
    texts = [
        (*row, None, ["a", None, "b", "c"][n % 4])
        for n, row in enumerate(edge_case_texts())
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    pieces = pack_documents(docs_df, encoder, window=512, max_queues=2).collect()

    reassembled, token_buffers = [], defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(token_buffers[piece.source]) and piece.length == len(
            decode_token_ids(piece)
        )
        token_buffers[piece.source] += decode_token_ids(piece)
        if len(token_buffers[piece.source]) == piece.doc_tokens:
            reassembled.append((piece.doc_id, token_buffers.pop(piece.source)))
    expected = [
        (doc_id, reference_token_ids(WORD_TOKENIZER, text))
        for doc_id, text in edge_case_texts()
    ]
    assert to_sorted_rows(reassembled) == to_sorted_rows(expected)
    assert {counts.total() for counts in count_tokens_by_sequence(pieces)[:-1]} == {512}

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    repacked_df = pack_documents(
        make_documents_df(spark, texts[::-1]), encoder, window=512, max_queues=2
    )
    assert to_sorted_rows(repacked_df.collect()) == to_sorted_rows(pieces)


@pytest.mark.parametrize("weights", [None, {"hot": 1, "warm": 2, None: 1}])
def test_sequences_match_target_source_mixture(spark, encoder, weights):
    sources = ["hot"] * 6 + ["warm"] * 3 + ["cold"]
    texts = [
        (n, generate_text(n, 20 + n % 90), None, sources[n % 10]) for n in range(300)
    ]
    pieces = pack_documents(
        make_documents_df(spark, texts), encoder, 256, weights
    ).collect()
    sequence_counts = count_tokens_by_sequence(pieces)
    totals = sum(sequence_counts, Counter())
    shares = Counter(hot=1, warm=2, cold=1) if weights else totals
    targets = {source: 256 * share / shares.total() for source, share in shares.items()}
    n_sequences_before_drain = int(
        min(totals[source] / target for source, target in targets.items())
    )
    assert n_sequences_before_drain > 40
    for counts in sequence_counts[: n_sequences_before_drain - 1]:
        assert counts == pytest.approx(targets, abs=3)
    assert {counts.total() for counts in sequence_counts[:-1]} == {256}


@pytest.mark.parametrize(("n_words", "padding"), [(11, []), (10, [9] * 5)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, n_words, padding
):
    text = "a " * n_words
    pieces_df = pack_documents(make_documents_df(spark, [(1, text)]), encoder, window=8)
    first, last = sorted(assemble_sequences(pieces_df, window=8, pad_id=9).collect())
    assert (
        decode_token_ids(first) + decode_token_ids(last)
        == reference_token_ids(WORD_TOKENIZER, text) + padding
    )
    assert (last.n_tokens, last.piece_offsets) == (n_words - 7, [0])
