"""DuckDB expressions for parsing cells, used to build the jobs' reference SQL queries.

The reference queries define each job's expected result in plain SQL, without regard to scalability. The tests
compare the jobs against them, so they deliberately share no code with the jobs.
"""

MISSING_MARKERS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def null_if_missing(cell: str) -> str:
    """Replace missing-value markers with null."""
    return f"CASE WHEN {cell} NOT IN {MISSING_MARKERS_SQL} THEN {cell} END"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def upper(text: str) -> str:
    """Convert to uppercase, handling sharp s, the only common letter that expands to two."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def parse_number(text: str) -> str:
    """Parse text as a double, returning null on failure."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def parse_iso_timestamp(text: str) -> str:
    """Parse `YYYY-MM-DD HH:MM:SS`, returning null on failure."""
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


def parse_month_first_timestamp(text: str) -> str:
    """Parse `M/D/YYYY H:MM`, returning null on failure."""
    pattern = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%m/%d/%Y %H:%M') END"


def to_amount(value: str) -> str:
    """Round a double half up from its shortest decimal representation; null if it overflows the amount type."""
    rounded = f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(18, 2))"
    return f"TRY_CAST(CASE WHEN abs({value}) < 0.001 THEN 0 ELSE {rounded} END AS DECIMAL(10, 2))"


def to_revenue(total: str) -> str:
    """Cast a sum to the revenue type, replacing null with 0."""
    return f"CAST(coalesce({total}, 0) AS DECIMAL(20, 2))"


def divide_half_even(total: str, count: str) -> str:
    """Return `total / count` rounded half to even at two decimals, or 0 if `count` is 0."""
    return f"coalesce(round_even(CAST(({total}) * 100 AS DOUBLE) / nullif({count}, 0), 0) / 100, 0)"
