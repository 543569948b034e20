"""Synthetic test documents and pure-Python reference implementations of tokenizing and shingling."""

import random
import re
import string

from pyspark.sql.functions import lit

from tillwise.session import create_small_dataframe
from tillwise.sources.tables import read_as_stored

# Nulls, blank text, duplicate rows and ids, int64 boundary ids and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (None, None),
    (None, "no id here"),
    (-(2**63), ""),
    (9001, None),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "twice the same row"),
    (9003, "twice the same row"),
    (9004, "one id"),
    (9004, "two texts"),
    (2**63 - 1, "\x00É\u00a0é\u2028漢 \U0001f4a1\n"),
]

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = """
    id variant high low line first spans node nodes label root pivot row place block bytes start
    shard features others finding count _1""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, text string")


def read_stored_table(spark, data_dir, name="documents"):
    return read_as_stored(spark, data_dir, name)


def with_conflicting_columns(df, *output_cols):
    """Add string columns that collide with intermediate and output names, plus a dotted name."""
    names = [*CONFLICTING_COLUMNS, "odd.name", *output_cols]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_extra_columns_unchanged(rows):
    assert {
        row[name] for row in rows for name in [*CONFLICTING_COLUMNS, "odd.name"]
    } == {"mine"}


def random_text(seed, n_words):
    """Generate random words, so that texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def shingle_set(words, width):
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}
