"""Encode texts with a ``tokenizers`` tokenizer, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cityledger.llm.texts import TextBatch, build_byte_table, lengths_to_offsets

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_BYTES = 1 << 23
_PIECES_PER_TEXT = 200
_TEXTS_PER_CALL = 100

_SEPARATOR_BYTES = build_byte_table(r"[ \n]")
_ALPHANUMERIC_BYTES = build_byte_table(r"[A-Za-z0-9]")
# A character whose UTF-8 encoding ends in any other byte cannot be whitespace.
_WHITESPACE_FINAL_BYTES = {
    chr(code).encode()[-1]
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
}
_WORD_ENDS = bytes(byte not in _WHITESPACE_FINAL_BYTES for byte in range(256))


def _splits_at_words(config: dict) -> bool:
    """Return whether tokens never span a word boundary or depend on the text beyond it.

    This holds for byte-level BPE with the standard pre-tokenizer regex and no other options that affect splitting.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_simple = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
        )
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and added_tokens_are_simple
    )


class TokenCache:
    """Size-bounded cache of token ids for previously encoded text pieces."""

    def __init__(self):
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())

    def encode(
        self,
        texts: TextBatch,
        split_offsets: np.ndarray,
        encode_pieces: Callable[[TextBatch], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split at ``split_offsets`` and return token ids and per-text offsets. ``encode_pieces`` handles cache misses."""
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, TextBatch(texts.data, split_offsets).to_arrow()]
        ).dictionary_encode()
        pieces = dict_encoded.dictionary
        piece_ids = pa.concat_arrays(
            [self._piece_ids, encode_pieces(TextBatch.of(pieces[num_cached:]))]
        )
        # Retain the earliest entries, since frequent pieces tend to appear early.
        cache_size = min(
            np.searchsorted(TextBatch.of(pieces).offsets, _MAX_CACHED_BYTES),
            _MAX_CACHED_PIECES,
        )
        self._pieces, self._piece_ids = pieces[:cache_size], piece_ids[:cache_size]
        ids = TextBatch.of(piece_ids.take(dict_encoded.indices[num_cached:]))
        return (
            np.frombuffer(ids.data, "<u4"),
            ids.offsets[np.searchsorted(split_offsets, texts.offsets)] // 4,
        )


class Encoder:
    """Caching tokenizer wrapper that encodes without truncation, padding or special tokens.

    If the tokenizer allows it, texts are split at word boundaries and token ids are cached per piece; otherwise texts
    are encoded whole. Either way, the ids exactly match the library's output for the full text.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_words = _splits_at_words(config)
        added_token_chars = re.escape(
            "".join(token["content"] for token in config["added_tokens"])
        )
        self._symbols = build_byte_table(rf"(?![ {added_token_chars}])[!-/:-@\[-`{{-~]")
        self._remembered = TokenCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only compete with other tasks and use extra memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. In a byte-level vocabulary, each character represents one byte."""
        added = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added
        return np.bincount(
            list(id_to_token), list(map(len, id_to_token.values()))
        ).astype(np.int64)

    def _encode_each(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                texts[i].decode(errors="replace")
                for i in range(len(texts))[start : start + _TEXTS_PER_CALL]
            ]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _encode_pieces(self, pieces: TextBatch) -> pa.Array:
        """Return each piece's token ids as bytes. Pieces that the pre-tokenizer would re-split are encoded as one text."""
        if not len(pieces):
            return pieces.to_arrow()
        starts = pieces.offsets[1:-1]
        ends = pieces.offsets[1:-1] - 1
        needs_split = ~(
            pieces.marked(_SEPARATOR_BYTES)[starts] & pieces.marked(_WORD_ENDS)[ends]
        )
        needs_split[::_PIECES_PER_TEXT] = True
        ids, _ = self._encode_each(
            TextBatch(
                pieces.data,
                np.concatenate([[0], starts[needs_split], pieces.offsets[-1:]]),
            )
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        # The tokens are longer than the input only if it contains invalid UTF-8.
        is_aligned = token_offsets[-1] == pieces.offsets[-1]
        ids, offsets = (
            (ids, np.searchsorted(token_offsets, pieces.offsets))
            if is_aligned
            else self._encode_each(pieces)
        )
        return TextBatch(ids.tobytes(), offsets * ids.itemsize).to_arrow()

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the split offsets: text boundaries, whitespace after a word, and symbols after a letter or digit."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = (
            texts.marked(_WORD_ENDS)[:-1] & texts.marked(_SEPARATOR_BYTES)[1:]
        )
        is_boundary[1:-1] |= (
            texts.marked(_ALPHANUMERIC_BYTES)[:-1] & texts.marked(self._symbols)[1:]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        batch = TextBatch.of(texts)
        if not self._by_words:
            return self._encode_each(batch)
        return self._remembered.encode(batch, self._cuts(batch), self._encode_pieces)
