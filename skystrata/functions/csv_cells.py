"""Convert CSV lines to JSON events, using each file's own header.

Spark's CSV reader requires one schema for all files, cannot distinguish empty cells from missing ones and drops
extra cells. Events must preserve all three, so lines are parsed here instead.
"""

import json

from skystrata.functions.sql import quoted
from skystrata.schema import ROW_NUMBER

_EXTRA_CELLS_KEY = quoted(json.dumps("null"))
_ROW_NUMBER_KEY = quoted(json.dumps(ROW_NUMBER.source))

# Match one RFC 4180 cell and its trailing comma; the capture group excludes enclosing quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows, so multi-megabyte lines are safe.
_QUOTED_CELL_PATTERN = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=",)'
_UNQUOTED_CELL_PATTERN = r'(?<!")[^,]*+'
_CELL_PATTERN = quoted(f'"?({_QUOTED_CELL_PATTERN}|{_UNQUOTED_CELL_PATTERN})"?,')
_ESCAPED_QUOTE = quoted('\\"')
_NO_BACKSLASH_OR_CONTROL_PATTERN = quoted(r"^[^\\\x00-\x1f]*+\z")


def json_cells(line: str) -> str:
    """Split a CSV line into JSON-encoded strings. Most lines only need quotes escaped and bypass ``to_json``."""
    cells = f"regexp_extract_all({line} || ',', {_CELL_PATTERN}, 1)"
    unescaped = """replace(cell, '""', '"')"""
    fast_path = f"""transform({cells}, cell -> concat('"', replace({unescaped}, '"', {_ESCAPED_QUOTE}), '"'))"""
    slow_path = f"transform({cells}, cell -> btrim(to_json(array({unescaped})), '[]'))"
    return (
        f"if({line} RLIKE {_NO_BACKSLASH_OR_CONTROL_PATTERN}, {fast_path}, {slow_path})"
    )


def member_names(header_cells: str) -> str:
    """Build JSON keys from a header's ``json_cells``, nulling names overridden by a later column or the row number."""
    later_names = f"array_append(slice({header_cells}, place + 2, size({header_cells})), {_ROW_NUMBER_KEY})"
    return f"transform({header_cells}, (name, place) -> if(array_contains({later_names}, name), NULL, name))"


def event_json(keys: str, cells: str, row_num: str) -> str:
    """Build a JSON object from a record's ``json_cells``, keyed by its header's ``member_names``.

    Missing cells become explicit nulls, and extra cells are collected in an array under the key "null".
    """
    has_extra_cells = f"size({cells}) > size({keys})"
    extra_cells = f"array_join(slice({cells}, size({keys}) + 1, size({cells})), ',')"
    usable_keys = f"if({has_extra_cells}, transform({keys}, name -> if(name = {_EXTRA_CELLS_KEY}, NULL, name)), {keys})"
    members = f"""concat_ws(
        ',',
        zip_with({usable_keys}, {cells}, (name, cell) -> concat(name, ':', coalesce(cell, 'null'))),
        if({has_extra_cells}, concat({_EXTRA_CELLS_KEY}, ':[', {extra_cells}, ']'), NULL),
        concat({_ROW_NUMBER_KEY}, ':', {row_num})
    )"""
    return f"concat('{{', {members}, '}}')"


def event_size_upper_bound(line_bytes: str, header_bytes: str) -> str:
    """Return an upper bound on the size of ``event_json``: each input byte expands to at most eight bytes."""
    return f"(8L * {line_bytes} + 8L * {header_bytes} + 64)"
