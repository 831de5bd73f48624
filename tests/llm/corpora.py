"""Small synthetic test corpora generated from random syllables."""

import random
import re

import pyarrow as pa

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "doc",
    "spans",
    "bytes",
    "blob",
    "row",
    "score",
    "ids",
    "size",
    "count",
    "language",
    "label",
)
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(COLLIDING_COLUMNS, pa.string())
)
SYLLABLES = ("ka", "lo", "mi", "ten", "ru", "sa", "be", "dor", "é", "wi", "pha", "gu")

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "two texts"),
    (9006, "😀 İstanbul ΟΔΟΣ e\u0301 \u00a0 中文 \x00 12345"),
]


def generate_words(seed, n_words, syllables=SYLLABLES):
    """Generate a list of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def replace_words(words, *positions):
    """Return a copy of `words` with a suffix added to the words at the given positions."""
    return [f"{word}x{i}" if i in positions else word for i, word in enumerate(words)]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples, adding all `COLLIDING_COLUMNS`."""
    records = [
        dict(zip(SCHEMA.names, row))
        | {"n_chars": row[1] and len(row[1]) or 0}
        | dict.fromkeys(COLLIDING_COLUMNS, "extra")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def tokenize(text):
    """Split text into byte tokens on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
