"""A blocked Bloom filter over a table's join keys, stored as a small table (Putze, Sanders and Singler, WEA 2007).

Each row holds one block of eight words. A key hashes to a block and sets one bit in each of its words. The filter is
therefore built with an aggregation and probed with a broadcast join, both of which run in Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate, quote
from cityledger.storage import ManagedTable

FILTER_LIMIT_SETTING = "spark.cityledger.keyFilterBytes"
DEFAULT_FILTER_LIMIT = 64 * 1024 * 1024

_MASKS = {
    f"_word{index}": f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * index}) & 63))"
    for index in range(8)
}
_BLOCK_BITS = 64 * len(_MASKS)
_BLOCK_BYTES_IN_MEMORY = 112
# The false positive rate is about 1 in 1,000 at the target bits per key, and about 1 in 3 at the minimum.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4


class KeyFilter(ManagedTable):
    """A Bloom filter that tests whether a row's key may be in a table, with no false negatives."""

    def __init__(self, df: DataFrame, hash_expr: str, blocks: int):
        self._hashed = f"{hash_expr} AS _hash"
        self._block = f"pmod(_hash, {blocks}L)"
        word_aggs = {name: f"bit_or({mask})" for name, mask in _MASKS.items()}
        super().__init__(
            aggregate(
                df.selectExpr(self._hashed), [f"{self._block} AS _hashes"], **word_aggs
            )
        )

    @classmethod
    def of(
        cls, df: DataFrame, row_count: int, keys: Sequence[str], probes: DataFrame
    ) -> KeyFilter | None:
        """Build a filter of ``df``'s keys for ``probes``, or return None if no useful one fits the size limit."""
        max_bytes = int(
            df.sparkSession.conf.get(FILTER_LIMIT_SETTING, str(DEFAULT_FILTER_LIMIT))
        )
        num_blocks = min(
            row_count * _BITS_PER_KEY // _BLOCK_BITS + 1,
            max_bytes // _BLOCK_BYTES_IN_MEMORY,
        )
        key_cols = list(map(quote, keys))
        # Equal values have equal hashes only if they share a data type and use binary collation.
        dtypes = [
            dtype
            for _, dtype in df.select(*key_cols).union(probes.select(*key_cols)).dtypes
        ]
        if num_blocks * _BLOCK_BITS <= row_count * _MIN_BITS_PER_KEY or any(
            "collate" in dtype for dtype in dtypes
        ):
            return None
        return cls(
            df,
            f"xxhash64({', '.join(map('CAST({} AS {})'.format, key_cols, dtypes))})",
            num_blocks,
        )

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely not in the table."""
        hashed = df.selectExpr("*", self._hashed)
        probed = hashed.join(
            F.broadcast(self.frame), F.expr(f"{self._block} = _hashes"), "left"
        )
        bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _MASKS.items()
        )
        return probed.selectExpr(
            "*", f"coalesce({bits_set}, false) AS {flag_col}"
        ).drop("_hash", "_hashes", *_MASKS)
