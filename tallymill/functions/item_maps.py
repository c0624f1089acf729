"""Item maps: counts per item packed into text such as `{"rock": 3, 'paper':02}`.

They look like JSON but are not: either quote will do, counts may have a plus sign or leading zeros,
names may repeat and their order matters. A name holds no quote, backslash, comma or colon, so a map
that passes `is_item_map` can be taken apart by plain splitting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    lit,
    size,
    split,
    substring_index,
    trim,
    try_element_at,
    when,
)

from tallymill.functions.fields import INTEGER_PATTERN, matches, strip_ends

_NAME_PATTERN = r"""[^"'\\,:]*"""
_ENTRY_PATTERN = (
    rf""" *(?:"{_NAME_PATTERN}"|'{_NAME_PATTERN}') *: *{INTEGER_PATTERN}(?![0-9]) *"""
)
# The possessive quantifier stops the JVM regex engine from using one stack frame per entry.
_ITEM_MAP_PATTERN = rf"\{{(?:{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+| *)\}}"


def is_item_map(text: Column) -> Column:
    """Check whether the text is a well-formed item map. Return false for null."""
    return text.isNotNull() & matches(text, _ITEM_MAP_PATTERN)


def split_entries(item_map: Column) -> Column:
    """Split a well-formed map into entry strings, preserving order and duplicates."""
    return when(item_map.contains(":"), split(strip_ends(item_map), ",")).otherwise(
        array()
    )


def get_entry_name(entry: Column) -> Column:
    """Return the entry's unquoted item name."""
    return strip_ends(trim(substring_index(entry, ":", 1)))


def get_entry_count(entry: Column) -> Column:
    """Return the entry's count as an integer."""
    return substring_index(entry, ":", -1).try_cast("int")


def has_entries(item_map: Column, count: int) -> Column:
    """Check whether a well-formed map has at least `count` entries."""
    return size(split(item_map, ":")) > count


def get_count_by_index(map_entries: Column, index: int) -> Column:
    """Return the count of the entry at `index` regardless of its name, or null if out of range."""
    return get_entry_count(get(map_entries, index))


def get_count_by_name(map_entries: Column, name: Column) -> Column:
    """Return the count of the last entry named `name`, or null if there is none."""
    matching_entries = F.filter(
        map_entries,
        lambda entry: entry.contains(name) & (get_entry_name(entry) == name),
    )
    return get_entry_count(try_element_at(matching_entries, lit(-1)))


def has_item(item_map: Column, name: str) -> Column:
    """Check whether a well-formed map has an entry named `name`."""
    return item_map.contains(f'"{name}"') | item_map.contains(f"'{name}'")
