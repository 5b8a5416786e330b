"""Prefix filtering: separate sets that overlap heavily but fall below the threshold (Xiao et al., WWW 2008).

Sort each set by ascending element frequency. The overlap of two sets is bounded by the length of each one's suffix from
their first shared element. For a match, that element must therefore come early in both; template elements sort last.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from cityledger.functions.sql import aggregate
from cityledger.llm.linking import deduplicate_groups
from cityledger.operators.lookup import Lookup
from cityledger.storage import ManagedTable


def _select_prefixes(
    elements: DataFrame, shared_elements: Lookup, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix elements as ``group``, with the suffix length from that element as ``remaining``.

    Elements unique to one set sort first and cannot produce a candidate pair, so they are omitted.
    """
    rarest_first_sql = "sort_array(collect_list(struct(holders, element))).element"
    sorted_sets = aggregate(
        shared_elements.join(elements, ["element"]),
        ["id", "size"],
        shared=rarest_first_sql,
    )
    min_overlap_sql = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    prefix_sql = f"slice(shared, 1, greatest(size(shared) - {min_overlap_sql} + 1, 0))"
    prefixes = sorted_sets.selectExpr(
        "id",
        "size",
        f"transform({prefix_sql}, (e, i) -> (e, size(shared) - i)) AS prefix",
    )
    return prefixes.selectExpr("id", "size", "inline(prefix) AS (group, remaining)")


def group_by_prefix(sets: DataFrame, threshold: Fraction) -> ManagedTable:
    """Group ids so that any two sets with a Jaccard similarity of at least ``threshold`` share a group.

    ``sets`` has one row per ``id``, with an array of distinct ``elements`` and its ``size`` as a long integer.
    The result has the same schema as that of ``deduplicate_groups``.
    """
    sets_table = ManagedTable(sets)
    elements = sets_table.frame.selectExpr("id", "size", "explode(elements) AS element")
    shared_elements = Lookup(
        aggregate(elements, ["element"], holders="count(*)").filter("holders > 1")
    )
    # Positional filter: two sets can reach the threshold only if each one's ``to_give`` is at least the other's ``needs``.
    required_sql = f"size * {threshold.numerator}"
    upper_bound_sql = f"bigint(remaining) * {threshold.numerator + threshold.denominator} - {required_sql}"
    prefix_entries = ManagedTable(
        _select_prefixes(elements, shared_elements, threshold).selectExpr(
            "group", "id", f"{required_sql} AS needs", f"{upper_bound_sql} AS to_give"
        )
    )
    group_bounds = Lookup(
        aggregate(
            prefix_entries.frame,
            ["group"],
            least_needed="min(needs)",
            most_given="max(to_give)",
        )
    )
    can_match = "to_give >= least_needed AND most_given >= needs"
    groups = deduplicate_groups(
        group_bounds.join(prefix_entries.frame, ["group"], "semi", where=can_match)
    )
    for table in (sets_table, shared_elements, prefix_entries, group_bounds):
        table.discard()
    return groups
