"""Split CSV text into records and cells with column expressions.

Spark's CSV reader applies one header to all files and can't number records or count their cells.
Each extract has its own header, so the text is split here and cells are mapped to column names afterwards.

Cells are separated by commas and records by LF or CRLF. A cell that starts with a double quote may contain
commas, line breaks and doubled quotes, and extends to the end of the text if the quote is never closed. Quotes
elsewhere, and backslashes, are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
NEXT_RECORD_PATTERN = rf"(?:\r?\n)*+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
_RECORD_PATTERN = rf"(?:\A\x{{FEFF}})?+{NEXT_RECORD_PATTERN}"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def first_record(body: Column) -> Column:
    """Return the first record after any byte order mark and empty lines, or an empty string if there is none."""
    return F.regexp_extract(body, _RECORD_PATTERN, 1)


def split_records(body: Column) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 1), "")


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)
