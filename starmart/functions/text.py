"""Column expressions for cleaning and comparing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import GUEST_CUSTOMER_ID, TRANSACTION_PREFIX

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(cell: Column) -> Column:
    """Replace a cell with null if it exactly matches a missing-value marker."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming a character set is slow, so it is skipped in the common case where both ends are visible ASCII.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def to_upper_case(text: Column) -> Column:
    """Convert to uppercase with full Unicode case mapping; a plain `upper` would depend on the JVM locale."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.upper(F.collate(text, "UNICODE")).cast("string")
    )


def normalize_key(text: Column) -> Column:
    """Trim and uppercase an id for comparison."""
    return to_upper_case(trim_whitespace(text))


def coalesce_guest_key(customer_key: Column) -> Column:
    """Replace a null, empty or `NAN` customer key with the shared guest key."""
    return F.when(~customer_key.isin("", "NAN"), customer_key).otherwise(
        GUEST_CUSTOMER_ID
    )


def parse_transaction_number(transaction_id: Column) -> Column:
    """Extract the number from a transaction id generated by a load, or return null for any other format."""
    digits = F.substr(transaction_id, F.lit(len(TRANSACTION_PREFIX) + 1))
    return F.when(
        transaction_id.rlike(rf"\A{TRANSACTION_PREFIX}[0-9]{{1,18}}\z"),
        digits.try_cast("bigint"),
    )


def collation_keys(text: Column) -> list[Column]:
    """Return case- and accent-insensitive grouping keys.

    The collation alone would also equate different space characters and ignore invisible ones, so a second
    key preserves all non-letter characters.
    """
    return [
        F.collate(text, "UNICODE_CI_AI").alias("letters"),
        F.regexp_replace(text, r"[\p{L}\p{M}]+", "a").alias("separators"),
    ]
