"""Mix the sources of a corpus to target weights by balanced sampling.

A source's target gives each of its documents the same expected number of copies. The integer part is always taken;
the fractional part is sampled with the cube method, so that both word and document counts match their expected values.

The flight phase runs in blocks of bounded size. The few undecided units from each block are merged into fewer blocks
for another round, until a source fits in one block and the landing phase runs. Only ids and sizes are shuffled.

A source usually ends within a few words of its target. If it has a document too large for the rest of a block to
offset, it may miss by up to half of that document's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate, literal, literals
from cityledger.llm import cube
from cityledger.llm.frames import (
    column,
    deduplicate_by_key,
    packed,
    replicate_rows,
    text_bytes,
    unpack_rows,
)
from cityledger.llm.texts import (
    NON_SPACE,
    TextBatch,
    build_byte_table,
    count_words,
    stretches,
)
from cityledger.llm.tiles import map_tiles
from cityledger.operators.lookup import Lookup
from cityledger.operators.ordering import with_row_number
from cityledger.storage import ManagedTable

_WORD_BYTES = build_byte_table(NON_SPACE)
_UNIT_COLUMNS = ["id", "digest", "twin", "source", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    The word budget is ``total`` times the corpus word count, allocated to sources by weight. Each source is capped at
    ``max_repeats`` times its own word count, and the excess is redistributed to the others. ``weights`` is either a
    mapping from source to weight, where unlisted sources get zero, or a sequence cycled over the sources in code point
    order, nulls last. ``block_rows`` bounds the number of units in a flight-phase block.
    """

    weights: dict[str | None, float] | Sequence[float]
    total: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    block_rows: int = 512

    def __post_init__(self):
        if self.block_rows < 2 * cube.LANDING_UNITS:
            raise ValueError(
                f"a block must hold at least {2 * cube.LANDING_UNITS} rows, or the pools never shrink"
            )


def _add_source_weights(
    sources: DataFrame, weights: dict[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, dict):
        map_args = [
            F.lit(item)
            for name, weight in weights.items()
            if name is not None
            for item in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), F.col("source")
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(mapped_weight)
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked, _ = with_row_number(sources, "rank", ["source IS NULL", "source"])
    weight = f"array({literals(map(float, weights))})[(rank - 1) % {len(weights)}]"
    return ranked.selectExpr("* EXCEPT (rank)", f"{weight} AS weight")


def _allocate_word_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling. Every iteration except the last caps at least one more source."""
    max_words_sql = f"double(source_size) * {config.max_repeats}"
    words_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = f"weight * {literal(words_per_weight)} > {max_words_sql}"
        stats = aggregate(
            sources,
            [],
            filled=f"count_if({is_capped})",
            words=f"sum(source_size) * {literal(float(config.total))} - sum(if({is_capped}, {max_words_sql}, 0))",
            weight=f"sum(if({is_capped}, 0, weight))",
        ).first()
        if stats.filled == prev_capped_count or not stats.weight:
            return sources.selectExpr(
                "*",
                f"least(weight * {literal(words_per_weight)}, {max_words_sql}) AS target",
            )
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        prev_capped_count = stats.filled


def _run_block_flights(
    batch: pa.RecordBatch, tiles: list[slice], seed: int
) -> Iterator[pa.RecordBatch]:
    tile_ids, block_counts, sizes, copies = (
        batch[name].to_numpy() for name in ("tile", "blocks", "size", "copies")
    )
    whole_copies = np.floor(copies)
    fractions = copies - whole_copies
    for tile in tiles:
        rng = np.random.default_rng([seed % 2**64, int(tile_ids[tile.start]) % 2**64])
        fractions[tile] = cube.run_flight_phase(fractions[tile], sizes[tile], rng)
        if block_counts[tile.start] == 1:
            fractions[tile] = cube.run_landing_phase(fractions[tile], sizes[tile], rng)
    yield batch.select([*_UNIT_COLUMNS, "blocks"]).append_column(
        "copies", pa.array(whole_copies + fractions)
    )


def _round_copy_counts(units: DataFrame, config: MixConfig) -> list[ManagedTable]:
    """Return one table per flight-phase round. Every unit has an integer ``copies`` value in exactly one of them."""
    schema = "id long, digest long, twin long, source string, size long, blocks long, copies double"
    rounds: list[ManagedTable] = []
    while not rounds or rounds[-1].figures["open"]:
        block_sql = (
            f"pmod(xxhash64({config.seed}L, {len(rounds)}, id, digest, twin), blocks)"
        )
        tiled = units.withColumn(
            "tile", F.expr(f"xxhash64(source, {len(rounds)}, {block_sql})")
        )
        sampled = map_tiles(
            tiled,
            partial(_run_block_flights, seed=config.seed),
            schema,
            "id",
            "digest",
            "twin",
        )
        rounds.append(ManagedTable(sampled, open="count_if(copies != floor(copies))"))
        units = rounds[-1].frame.filter("copies != floor(copies)")
        units = units.withColumn(
            "blocks",
            F.expr(f"ceil(blocks * {cube.LANDING_UNITS} / {config.block_rows})"),
        )
    return rounds


def _word_count(text: Column) -> Column:
    @F.arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    count_words(TextBatch.of(texts[chunk]), _WORD_BYTES)
                    for chunk in stretches(texts)
                ]
            )
        )

    return word_count(text)


def _pack_documents(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    doc_id = column(id_column).cast("long")
    text = text_bytes(text_column)
    source = column(source_column).cast("string")
    return packed(
        docs,
        id=doc_id,
        text=text,
        source=source,
        digest=F.xxhash64(doc_id, source.isNull(), source, text),
    )


def _build_sampling_units(documents: DataFrame) -> ManagedTable:
    """Build one sampling unit per row. Duplicates get distinct ``twin`` indices so they also spread across blocks."""
    word_counts = documents.select(
        "id", "digest", "source", _word_count(F.col("text")).alias("size")
    )
    return ManagedTable(
        replicate_rows(
            word_counts.groupBy(*word_counts.columns).count(), "count", "twin"
        )
    )


def _build_mix_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    units = _build_sampling_units(documents)
    source_totals = ManagedTable(
        aggregate(
            units.frame, ["source"], source_size="sum(size)", documents="count(*)"
        )
    )
    source_targets = Lookup(
        _allocate_word_targets(
            _add_source_weights(source_totals.frame, config.weights), config
        )
    )
    expected_copies = source_targets.join(
        units.frame, ["source"], null_safe=True
    ).selectExpr(
        *_UNIT_COLUMNS,
        f"ceil(documents / {config.block_rows}) AS blocks",
        f"least(coalesce(try_divide(target, source_size), 0), {config.max_repeats}) AS copies",
    )
    rounds = _round_copy_counts(expected_copies, config)
    units.discard()
    source_totals.discard()
    rounded_copies = reduce(DataFrame.union, (table.frame for table in rounds)).filter(
        "copies = floor(copies)"
    )
    return source_targets.join(rounded_copies, ["source"], null_safe=True).selectExpr(
        *_UNIT_COLUMNS, "source_size", "target", "bigint(copies) AS copies"
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's integer id, source, ``size``, ``source_size``, source-level ``target`` and ``copies``.

    Sizes count words separated by ASCII whitespace; a null text has size 0. A null source is treated like any other,
    and a source without words gets no copies. Duplicate rows and rows with a null id are sampled as separate units.
    Other columns are ignored. The result depends on the rows and the seed, not on row order or partitioning.
    Texts are never truncated, and empty input returns no rows.
    """
    plan = _build_mix_plan(
        _pack_documents(docs, id_column, text_column, source_column), config
    )
    return plan.drop("digest", "twin").withColumnsRenamed(
        {"id": id_column, "source": source_column}
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` with all columns, replicated according to the copy counts from ``plan_mix``."""
    documents = _pack_documents(docs, id_column, text_column, source_column)
    plan = _build_mix_plan(documents, config).filter("copies > 0")
    join_keys = ["id", "digest"]
    copy_counts = Lookup(
        aggregate(
            plan.withColumn("id", F.expr("coalesce(id, digest)")),
            join_keys,
            copies="sum(copies)",
        )
    )
    deduplicated = deduplicate_by_key(
        documents.selectExpr("row", "coalesce(id, digest) AS id", "digest"),
        join_keys,
        "string(row)",
    )
    return unpack_rows(
        replicate_rows(copy_counts.attach(deduplicated, join_keys), "copies", "copy")
    )
