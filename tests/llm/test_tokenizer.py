"""Tests that encoding texts as cached chunks yields the same IDs as the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm import tokenizer
from riskloom.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, load_encoder
from riskloom.llm.tokenizer import TextEncoder
from tests.llm.corpus import reference_token_ids, edge_case_texts

TEXT_FRAGMENTS = [
    *"aZ19.,'!_é漢Σİ😀\x00\x01\x1c\N{COMBINING ACUTE ACCENT}",
    *"    \n\n\t\r\x85\xa0    　",
    *["the", "'s", "'ll", "...", "<|endoftext|>"],
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file_name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_across_cache_evictions(file_name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 20_000)
    encoder = load_encoder(file_name)
    rng = random.Random(5)
    batches = [[None], [""], [text for _, text in edge_case_texts()]]
    for batch_index in range(40):
        fragments = [
            fragment
            for fragment in TEXT_FRAGMENTS
            if batch_index % 4 == 0 or fragment != "\x01"
        ]
        batches.append(["".join(rng.choices(fragments, k=size)) for size in range(60)])
    for texts in batches:
        assert encode_texts(encoder, texts) == [
            reference_token_ids(file_name, text) for text in texts
        ]


def test_falls_back_to_whole_texts_when_tokenizer_does_not_support_chunking(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    encoder = TextEncoder(str(tmp_path / "prefixing.json"), end_id=70_000)
    text = "One,\ntwo."
    assert encode_texts(encoder, [text, None]) == [
        [*prefix_tokenizer.encode(text).ids, 70_000],
        [70_000],
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    (ids,) = encode_texts(
        TextEncoder(path, 2, special_tokens_as_text=True), ["<|endoftext|>"]
    )
    assert len(ids) > 2 and 50256 not in ids
