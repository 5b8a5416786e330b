"""How two tokenizations of the same bytes line up, for NumPy code inside tasks.

The ends of all tokens cut a text into stretches. Each stretch lies in exactly one token of A and one of B, so the
stretches are the *links*: the pairs of tokens that overlap. Where tokens of both end, a *group* ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityledger.llm.texts import TextBatch, lengths_to_offsets, owners

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# What follows an id when groups are spelled out: within a side, after side A, after a group and after a text.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenBatch:
    """The ids of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class VocabularyPair:
    """The length in bytes of every token, and ``identity``: for each id of A the id of B with the same bytes, or -1."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    identity: np.ndarray

    @classmethod
    def of(cls, a_tokens: list[bytes], b_tokens: list[bytes]) -> VocabularyPair:
        """Of ids with equal bytes the last is taken, since single bytes come first and are only a fallback."""
        same_bytes = {token: number for number, token in enumerate(b_tokens)}
        lengths = (
            np.fromiter(map(len, tokens), np.int32) for tokens in (a_tokens, b_tokens)
        )
        return cls(
            *lengths,
            np.array([same_bytes.get(token, -1) for token in a_tokens], np.int32),
        )

    @property
    def id_count(self) -> int:
        return max(len(self.a_lengths), len(self.b_lengths))

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.id_count <= 2**16 else "<u4")

    def unpack(self, packed: pa.Array) -> TokenBatch:
        flat = TextBatch.of(packed)
        return TokenBatch(
            np.frombuffer(flat.data, self.id_type),
            flat.offsets // self.id_type.itemsize,
        )

    def spellings(self) -> pa.Array:
        """Every id in decimal, once with each separator."""
        numbers = pa.array(np.repeat(np.arange(self.id_count), len(_SEPARATORS))).cast(
            pa.string()
        )
        return pc.binary_join_element_wise(
            numbers, pa.array(_SEPARATORS * self.id_count), ""
        ).cast(pa.large_binary())


class TokenLinks:
    """The links of some texts, in order. Those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, a: TokenBatch, b: TokenBatch, pair: VocabularyPair):
        self.a, self.b, self._pair = a, b, pair
        a_cuts = lengths_to_offsets(pair.a_lengths[a.ids])
        b_cuts = lengths_to_offsets(pair.b_lengths[b.ids])
        marks = np.zeros(a_cuts[-1] + 1, np.uint8)
        marks[a_cuts[1:]] = _A_ENDS
        marks[b_cuts[1:]] |= _B_ENDS
        ends = np.flatnonzero(marks)
        self._ending = marks[ends]
        self.offsets = np.searchsorted(ends, a_cuts[a.offsets], "right")

    def _ids(self, tokens: TokenBatch, side: int) -> np.ndarray:
        ends_here = (self._ending & side) > 0
        return tokens.ids[np.cumsum(ends_here) - ends_here].astype(np.int64)

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """The links whose two tokens have the same bytes, as ``text * |A| + a``; and the others, as that ``* |B| + b``.

        The first are the exact one-to-one groups. Equal tokens that merely overlap, as in ``aa a`` against ``a aa``, go
        with them, so that no pair of ids is counted in two places.
        """
        a_ids = self._ids(self.a, _A_ENDS)
        b_ids = self._ids(self.b, _B_ENDS)
        keys = owners(self.offsets) * len(self._pair.a_lengths) + a_ids
        is_same = self._pair.identity[a_ids] == b_ids
        return keys[is_same], (keys * len(self._pair.b_lengths) + b_ids)[~is_same]

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many tokens of A and of B each group has, and the offsets of each text's groups."""
        last_links = np.flatnonzero(self._ending == _BOTH_END)
        sizes = (
            np.diff(np.cumsum((self._ending & side) > 0)[last_links], prepend=0)
            for side in (_A_ENDS, _B_ENDS)
        )
        return *sizes, np.searchsorted(last_links, self.offsets)

    def spelled(self, spellings: pa.Array) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_sizes, b_sizes, _ = self.groups()
        sides = np.column_stack([a_sizes, b_sizes]).ravel()
        is_b = np.repeat(np.arange(len(sides)) % 2 == 1, sides)
        side_ends = np.cumsum(sides) - 1
        entries = np.empty(len(is_b), np.int64)
        text_ends = self.a.offsets + self.b.offsets
        entries[~is_b], entries[is_b] = self.a.ids, self.b.ids
        entries *= len(_SEPARATORS)
        for last_ids in (side_ends, side_ends[1::2], text_ends[text_ends > 0] - 1):
            entries[last_ids] += 1
        written = TextBatch.of(spellings.take(entries))
        return (
            TextBatch(written.data, written.offsets[text_ends])
            .to_arrow()
            .cast(pa.string())
        )
