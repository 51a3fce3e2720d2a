"""Regex-based parsing of CSV documents stored in a string column.

Spark's CSV source applies one header to all files in a scan, and ``from_csv`` parses only a single
record. Neither works for exports, which vary in column order and contain multiline cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell may start with a quoted section, where quotes are escaped by doubling. If unterminated, it
# extends to the end of the input. Quotes elsewhere are literal. Records end in LF or CRLF.
# Possessive quantifiers prevent backtracking, giving linear time and constant stack usage.
QUOTED_TEXT = r'(?:[^"]+|"")*+'
CELL = rf'(?:"{QUOTED_TEXT}"?+)?+(?:[^,\r\n]+|\r(?!\n))*+'
RECORD = rf"(?!\r?\n|\z){CELL}(?:,{CELL})*+"
BYTE_ORDER_MARK = r"^\x{FEFF}"


def split_records(document: Column) -> Column:
    """Split a CSV document into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(document, BYTE_ORDER_MARK, ""), F.lit(RECORD), 0
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL})"), 1)


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    quoted = F.regexp_extract(cell, f'^"({QUOTED_TEXT})', 1)
    suffix = F.regexp_replace(cell, f'^"{QUOTED_TEXT}"?', "")
    unescaped = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)
