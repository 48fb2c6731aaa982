"""Parse CSV text stored in a string column.

``from_csv`` expects a single record and a fixed schema, whereas a delivered file has many records and its own
header. All regex quantifiers are possessive, so matching runs in linear time and cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOM_PATTERN = r"\A\x{FEFF}"
_QUOTED_PATTERN = r'"[^"]*+"'
_RECORD_PATTERN = rf'(?!{_BOM_PATTERN})(?:{_QUOTED_PATTERN}|[^"\r\n]++|\r(?!\n))++'
_CELL_PATTERN = rf'((?:{_QUOTED_PATTERN}|[^",]++)*+),'


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, header first, skipping empty lines and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_csv_cells(record: Column) -> Column:
    """Split a CSV record into cells without unquoting them."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_csv_header(text: Column | str) -> Column:
    """Return the column names from CSV text, parsing only the first record."""
    return F.transform(
        split_csv_cells(F.regexp_extract(text, _RECORD_PATTERN, 0)), unquote
    )
