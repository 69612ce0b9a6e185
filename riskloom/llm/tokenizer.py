"""Text encoding with a ``tokenizers`` library file, cached so each distinct word is encoded once."""

import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from riskloom.llm.arrays import from_binary_array, to_binary_array

# Bytes of text that a task encodes at once. Larger chunks need fewer cache lookups per word.
ENCODING_CHUNK_BYTES = 8 << 20
_CACHE_BYTES = 48 << 20
_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
_PIECES_PER_CALL = 256
# Control character used to join pieces, so that many can be encoded in one tokenizer call.
_PIECE_SEPARATOR = "\x01"
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = "It's a test,  of cuts.\n\nÉté\n 12.5, x.y,z e.g.\n\t(ΟΔΟΣ) 漢字 .\n"


class TextEncoder:
    """Encodes full texts without adding special tokens, and appends ``end_id`` to each.

    Texts are split into pieces at the tokenizer's own word boundaries, and a bounded cache maps
    pieces to token ids. If splitting changes the ids of a probe text, whole texts are encoded
    instead. Either way the ids match ``Tokenizer.encode``. A null text is treated as empty, and
    invalid UTF-8 bytes are decoded as U+FFFD.

    With ``special_tokens_as_text``, special tokens that appear literally in a text are encoded as
    plain text. Until first use an encoder holds only the file's content, which keeps it cheap to
    broadcast. Each Python worker then reuses its cache across tasks.
    """

    def __init__(self, path: str, end_id: int, special_tokens_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        self.end_id = end_id
        tokenizer = self._load()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._can_cut = _supports_piecewise_encoding(tokenizer)
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, text_bounds = from_binary_array(texts)
        piece_bounds = (
            _find_piece_boundaries(data, text_bounds)
            if self._can_cut
            else np.unique(text_bounds)
        )
        pieces = to_binary_array(data, piece_bounds).dictionary_encode()
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        ids, piece_offsets = from_binary_array(encoded, self.dtype)
        offsets = piece_offsets[np.searchsorted(piece_bounds, text_bounds)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece as bytes, encoding and caching any misses."""
        if self._cache.get_total_buffer_size() > _CACHE_BYTES:
            self._cache = _CACHE_SCHEMA.empty_table()
        piece_indices = pc.index_in(self._cache["piece"], pieces)
        hit_indices = piece_indices.drop_null().to_numpy()
        cached_ids = self._cache["ids"].filter(piece_indices.is_valid())
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)

        new_pieces = pieces.take(miss_indices)
        decoded_pieces = [
            piece.decode(errors="replace")
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        ]
        all_ids = [np.empty(0, self.dtype)]
        all_ends = [np.zeros(1, np.int64)]
        for start in range(0, len(decoded_pieces), _PIECES_PER_CALL):
            ids, ends = self._tokenize(decoded_pieces[start : start + _PIECES_PER_CALL])
            all_ids.append(ids.astype(self.dtype))
            all_ends.append(all_ends[-1][-1] + ends)
        new_ids = to_binary_array(np.concatenate(all_ids), np.concatenate(all_ends))
        self._cache = pa.concat_tables(
            [self._cache, pa.table({"piece": new_pieces, "ids": new_ids})]
        )

        order = np.empty(len(pieces), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(pieces))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pieces and the end offset of each piece."""
        joined = _PIECE_SEPARATOR.join([*pieces, ""])
        if self._can_cut and joined.count(_PIECE_SEPARATOR) == len(pieces):
            ids = np.array(_encode_batch(self._dividing, [joined])[0])
            is_separator = ids == self._dividing.token_to_id(_PIECE_SEPARATOR)
            return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(
                len(pieces)
            )
        id_lists = _encode_batch(self._plain, pieces)
        return np.fromiter(chain.from_iterable(id_lists), np.int64), np.cumsum(
            list(map(len, id_lists))
        )

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _dividing(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_PIECE_SEPARATOR, normalized=False)])
        return tokenizer


def _find_piece_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits occur at text boundaries, before whitespace that starts with a space or line feed, and
    between an ASCII letter and a following period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, curr_bytes = data[:-1], data[1:]
    is_word_end = ((curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_word_end & (prev_bytes >= 0x80))
    is_word_end[after_multibyte] = ~_IS_UNICODE_SPACE_BYTE[data[after_multibyte - 1]]
    is_after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_word_end | is_after_letter & (
        (curr_bytes == ord(".")) | (curr_bytes == ord(","))
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()
    bounds = _find_piece_boundaries(
        np.frombuffer(probe, np.uint8), np.array([0, len(probe)])
    )
    pieces = [probe[start:end].decode() for start, end in pairwise(bounds)]
    expected_ids, *piece_ids = _encode_batch(tokenizer, [probe.decode(), *pieces])
    return expected_ids == list(chain.from_iterable(piece_ids))


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
