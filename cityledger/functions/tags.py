"""Free-form tags, stored as ``array<struct<k, v>>``. For duplicate keys, the first non-null value is used."""

from collections.abc import Iterable

from cityledger.functions.sql import literal, literals


def drop_incomplete_tags(tags: str) -> str:
    """Drop tags with a null key or value."""
    return f"filter({tags}, _tag -> _tag.k IS NOT NULL AND _tag.v IS NOT NULL)"


def tag_value(tags: str, key: str) -> str:
    return f"get(filter({tags}, _tag -> _tag.k = {literal(key)} AND _tag.v IS NOT NULL), 0).v"


def has_tag(tags: str, key: str) -> str:
    return f"exists({tags}, _tag -> _tag.k <=> {literal(key)} AND _tag.v IS NOT NULL)"


def drop_tags(tags: str, keys: Iterable[str]) -> str:
    return f"filter({tags}, _tag -> _tag.k NOT IN ({literals(keys)}))"


def column_name(key: str) -> str:
    """Return the name of the column that a tag is flattened into."""
    return key.replace(":", "_")
