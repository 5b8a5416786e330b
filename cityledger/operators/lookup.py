"""Joins between a large fact table and a derived lookup table that handle any table size or key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cityledger.functions.sql import aggregate, quote
from cityledger.operators import positions
from cityledger.operators.key_filter import KeyFilter
from cityledger.sources.binary_files import is_reachable
from cityledger.storage import ManagedTable

BROADCAST_LIMIT_SETTING = "spark.cityledger.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
KEY_SAMPLE_SETTING = "spark.cityledger.keySampleFraction"
DEFAULT_KEY_SAMPLE = 0.01

_STREAM_SALTS = 16
# A key filter is applied only up to this pass rate. Left and anti joins need a second scan to keep the rejected rows.
_MAX_PASS_RATE_BY_JOIN_TYPE = {"inner": 0.9, "semi": 0.9, "left": 0.5, "anti": 0.5}
_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit, in bytes, configured for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _memory_size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that estimates a value's size in bytes in Spark's binary row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{2 * _SLOT_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _memory_size_sql(f"{expr}.{quote(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return " + ".join([str(2 * _SLOT_BYTES), *field_sizes])
    if isinstance(data_type, ArrayType):
        item_var = f"_item{depth}"
        item_size = _memory_size_sql(item_var, data_type.elementType, depth + 1)
        if item_var in item_size:
            total_size = f"aggregate({expr}, 0L, (_sum{depth}, {item_var}) -> _sum{depth} + {item_size})"
        else:
            total_size = f"bigint(array_size({expr})) * ({item_size})"
        return f"{3 * _SLOT_BYTES} + coalesce({total_size}, 0)"
    return str(_SLOT_BYTES)


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    where: str = "true",
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left side's key columns in their original positions."""
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    key_conditions = [
        f"{quote(key)} {'<=>' if null_safe else '='} {alias}"
        for key, alias in aliases.items()
    ]
    condition = F.expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class KeySample(ManagedTable):
    """Row counts per join key from a sample. They affect how a join is executed, never its result."""

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        key_filter: KeyFilter | PositionFilter | None = None,
    ):
        fraction = float(
            facts.sparkSession.conf.get(KEY_SAMPLE_SETTING, str(DEFAULT_KEY_SAMPLE))
        )
        counts = aggregate(
            facts.sample(fraction=fraction, seed=0), map(quote, keys), _rows="count(*)"
        )
        super().__init__(
            (
                key_filter.marked(counts, "_passes")
                if key_filter
                else counts.selectExpr("*", "true AS _passes")
            ),
            all="coalesce(sum(_rows), 0)",
            passing="coalesce(sum(if(_passes, _rows, 0)), 0)",
        )

    @property
    def passing_share(self) -> float:
        return self.figures["passing"] / max(self.figures["all"], 1)

    def hot_keys(self, among_passing: bool = False) -> DataFrame:
        """Return the keys that would overload a task, each with its number of salt buckets in ``_salts``.

        A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys
        than partitions.
        """
        counts = self.frame.filter("_passes") if among_passing else self.frame
        partition_size = max(
            self.figures["passing" if among_passing else "all"]
            // get_shuffle_partitions(counts),
            1,
        )
        hot_counts = counts.filter(f"_rows > {partition_size}")
        return hot_counts.selectExpr(
            "* EXCEPT (_rows, _passes)", f"ceil(_rows / {partition_size}) AS _salts"
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    where: str = "true",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows to every salt bucket.

    The salt is derived from the row's input partition ID. Unlike a random salt it is stable across task retries,
    and unlike a row hash it also separates duplicate rows. A streaming DataFrame cannot be sampled, so all of its
    keys are spread over a fixed number of buckets.
    """
    if facts.isStreaming:
        facts, lookup = (
            side.withColumn("_salts", F.lit(_STREAM_SALTS).cast("long"))
            for side in (facts, lookup)
        )
    else:
        salt_counts = F.broadcast(
            KeySample(facts, keys).hot_keys() if hot_keys is None else hot_keys
        )
        facts, lookup = (
            _equi_join(side, salt_counts, keys, "left", null_safe=True)
            for side in (facts, lookup)
        )
    salted = facts.withColumn(
        "_salt", F.expr("pmod(spark_partition_id(), coalesce(_salts, 1))")
    )
    replicated = lookup.withColumn(
        "_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    joined = _equi_join(
        salted.drop("_salts"),
        replicated.drop("_salts"),
        [*keys, "_salt"],
        how,
        null_safe,
        where,
    )
    return joined.drop("_salt")


class PositionFilter(ManagedTable):
    """An exact filter used when there are too many keys for a ``KeyFilter``. Shuffles only keys and file positions."""

    def __init__(self, df: DataFrame, keys: Sequence[str], null_safe: bool):
        self._keys, self._null_safe = keys, null_safe
        super().__init__(df.select(*map(quote, keys)).distinct())

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the table.

        Without file positions, entire rows are shuffled, so such input should be small and have no hot keys.
        """
        if not positions.has_positions(df):
            flagged_keys = self.frame.withColumn(flag_col, F.lit(True))
            return _equi_join(
                df, flagged_keys, self._keys, "left", self._null_safe
            ).fillna({flag_col: False})
        indexed = positions.with_positions(df)
        key_positions = indexed.select(*map(quote, self._keys), *positions.COLUMNS)
        joined = salted_join(
            key_positions, self.frame, self._keys, "semi", self._null_safe
        )
        matches = joined.selectExpr(
            *positions.COLUMNS, "struct(0L AS _number) AS _partner"
        )
        return indexed.withColumn(
            flag_col, F.size(positions.build_matches_column(matches)) > 0
        ).drop(*positions.COLUMNS)


class Lookup(ManagedTable):
    """A derived lookup table, materialized once with size statistics, for joining to large fact tables.

    A small table is broadcast, so the fact table is never shuffled. Otherwise a Bloom filter of its keys is
    broadcast, so unmatched rows skip the shuffle and the rest go through a salted join. If there are too many keys
    for a Bloom filter, rows read directly from Parquet files are filtered with a ``PositionFilter``.

    Keyword arguments are additional SQL aggregates to compute; their results are available in ``figures``.
    """

    def __init__(self, df: DataFrame, /, **metrics: str):
        column_sizes = [
            _memory_size_sql(quote(field.name), field.dataType) for field in df.schema
        ]
        row_bytes = " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *column_sizes])
        super().__init__(
            df, size=f"coalesce(sum({row_bytes}), 0)", entries="count(*)", **metrics
        )
        self._helpers: list[ManagedTable] = []

    def discard(self) -> None:
        for table in (super(), *self._helpers):
            table.discard()

    @property
    def is_small(self) -> bool:
        return self.figures["size"] <= get_broadcast_limit(self.frame)

    def _can_place(self, facts: DataFrame) -> bool:
        return positions.has_positions(facts) and is_reachable(self.path)

    def _filter(
        self, lookup: DataFrame, facts: DataFrame, keys: Sequence[str], null_safe: bool
    ) -> KeyFilter | PositionFilter | None:
        if key_filter := KeyFilter.of(lookup, self.figures["entries"], keys, facts):
            return key_filter
        has_payload = set(facts.columns).difference(keys, positions.COLUMNS)
        return (
            PositionFilter(lookup, keys, null_safe)
            if has_payload and self._can_place(facts)
            else None
        )

    def join(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
        columns: Sequence[str] | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Join ``facts`` (the left side) to this table on same-named keys; ``how`` is inner, left, semi or anti.

        ``columns`` are SQL expressions that select or rename this table's columns before the join. ``where`` is an
        additional join condition; it can reference the key columns of ``facts``, but not those of this table.
        """
        lookup = self.frame.selectExpr(*columns) if columns else self.frame
        if self.is_small:
            return _equi_join(facts, F.broadcast(lookup), keys, how, null_safe, where)
        key_filter = (
            None if facts.isStreaming else self._filter(lookup, facts, keys, null_safe)
        )
        if not key_filter:
            return salted_join(facts, lookup, keys, how, null_safe, where)
        sample = KeySample(facts, keys, key_filter)
        self._helpers += [key_filter, sample]
        if sample.passing_share > _MAX_PASS_RATE_BY_JOIN_TYPE[how]:
            return salted_join(
                facts, lookup, keys, how, null_safe, where, sample.hot_keys()
            )
        flagged = key_filter.marked(facts, "_passes")
        candidates, unmatched = (
            flagged.filter(condition).drop("_passes")
            for condition in ("_passes", "NOT _passes")
        )
        joined = salted_join(
            candidates,
            lookup,
            keys,
            how,
            null_safe,
            where,
            sample.hot_keys(among_passing=True),
        )
        null_cols = (
            F.lit(None).cast(field.dataType)
            for field in joined.schema[len(facts.columns) :]
        )
        return (
            joined.union(unmatched.select("*", *null_cols))
            if how in ("left", "anti")
            else joined
        )

    def attach(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join fact rows that are much wider than their keys and their few matches, such as documents or images.

        Rows read directly from Parquet files are never shuffled, regardless of this table's size or how many of
        them match. See ``positions``.
        """
        if self.is_small or not self._can_place(facts):
            return self.join(facts, keys, how)
        indexed = positions.with_positions(facts)
        key_cols = list(map(quote, keys))
        fields = [quote(name) for name in self.frame.columns if name not in keys]
        match_sql = f"struct({', '.join([*fields, 'xxhash64(_metadata.file_path) ^ _metadata.row_index AS _number'])})"
        key_positions = indexed.select(*key_cols, *positions.COLUMNS)
        matches = self.join(
            key_positions, keys, columns=[*key_cols, f"{match_sql} AS _partner"]
        )
        matches_col = positions.build_matches_column(matches.drop(*keys))
        with_matches = indexed.withColumn("_partners", matches_col).drop(
            *positions.COLUMNS
        )
        if how in ("semi", "anti"):
            return with_matches.filter(
                f"size(_partners) {'>' if how == 'semi' else '='} 0"
            ).drop("_partners")
        exploded = with_matches.selectExpr(
            "*", f"{'inline' if how == 'inner' else 'inline_outer'}(_partners)"
        )
        return exploded.drop("_partners", "_number")


def with_group_stats(
    df: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Add per-group SQL aggregates to every row; null keys form their own group.

    This avoids a window function, which would send a whole group to one task. ``df`` is scanned twice, so
    materialize it first if it is expensive to compute.
    """
    return Lookup(aggregate(df, map(quote, keys), **aggregations)).join(
        df, keys, null_safe=True
    )
