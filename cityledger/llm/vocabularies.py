"""A common interface for ``tokenizers`` and SentencePiece models that exposes the bytes of each token.

Both implementations expect texts with a leading space and treat special token strings as plain text.
"""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cityledger.llm.encoding import Encoder, TokenCache
from cityledger.llm.texts import TextBatch, lengths_to_offsets

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


class Vocabulary(Protocol):
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible Latin-1 bytes map to themselves; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


class ByteLevelVocabulary:
    """Adapter for a byte-level tokenizer from the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only the tokens of a byte-level tokenizer stand for exact bytes"
            )
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._definition = json.dumps(config)
        self._encoder = Encoder(self._definition)

    def token_bytes(self) -> list[bytes]:
        config = json.loads(self._definition)
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(texts.to_arrow())


class PieceVocabulary:
    """Adapter for a SentencePiece model that adds its own leading space, so the first byte of each text is stripped.

    If the model preserves whitespace and no piece crosses a word boundary, texts are split into words and the token
    ids of each word are cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, model_proto: bytes):
        self._model = model_proto
        self._remembered = TokenCache()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _by_words(self) -> bool:
        preserves_spaces = self._processor.normalize(" a  b ") == "  a  b ".replace(
            " ", _SPACE_MARK
        )
        return preserves_spaces and not any(
            b" " in token.lstrip(b" ") for token in self.token_bytes()
        )

    def token_bytes(self) -> list[bytes]:
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def _encode_pieces(self, chunks: TextBatch) -> pa.Array:
        """Encode each chunk as packed ids. A lone space is special-cased: the model would see empty text and emit no ids."""
        encode = self._processor.encode
        space_ids = [self._processor.piece_to_id(_SPACE_MARK)]
        encodings = [
            encode(chunk[1:].decode(errors="replace")) or space_ids
            for chunk in chunks.to_arrow().to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(encodings), "<u4")
        lengths = np.fromiter(map(len, encodings), np.int64)
        return TextBatch(
            ids.tobytes(), lengths_to_offsets(lengths) * ids.itemsize
        ).to_arrow()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_words:
            is_space = np.frombuffer(texts.data, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[texts.offsets] = True
        return self._remembered.encode(
            texts, np.flatnonzero(is_boundary), self._encode_pieces
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer from a local file: ``*.json`` in the ``tokenizers`` format, otherwise a SentencePiece model."""
    content = Path(path).read_bytes()
    return (
        ByteLevelVocabulary(content.decode())
        if path.endswith(".json")
        else PieceVocabulary(content)
    )
