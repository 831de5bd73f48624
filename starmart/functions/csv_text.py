"""Column expressions that split CSV text into records and cells.

Spark's CSV reader needs one schema for all files and cannot report which record had extra cells in which
position, so exports are parsed with these expressions. All quantifiers are possessive, so matching takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# A quote only starts quoting at the start of a cell; an escaped quote ("") matches as two adjacent quoted segments.
QUOTED_PATTERN = r'(?:"[^"]*+")*+'
RECORD_PATTERN = (
    rf"(?!\r?\n|\r?\z){QUOTED_PATTERN}[^,\n]*+(?:,{QUOTED_PATTERN}[^,\n]*+)*+"
)
CELL_PATTERN = rf",({QUOTED_PATTERN}[^,]*+)"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{QUOTED_PATTERN}(?!")[^,]*+,)*+{QUOTED_PATTERN}"'


def split_records(content: Column) -> Column:
    """Split file content into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(
        _strip_byte_order_mark(content), F.lit(RECORD_PATTERN), 0
    )


def extract_header(content: Column) -> Column:
    """Return the first record of `split_records` without parsing the rest, or null if there is none."""
    return F.regexp_substr(_strip_byte_order_mark(content), F.lit(RECORD_PATTERN))


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    quoted_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN))
    return F.when(record.contains('"'), quoted_cells).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes of a quoted cell and unescape its doubled quotes."""
    inner = F.regexp_replace(cell, r'\A"|"\z', "")
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN)


def _strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
