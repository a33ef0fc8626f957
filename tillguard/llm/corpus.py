"""Shared helpers for corpus operators: word tokenization, row keys and SQL literals."""

import json
import string

from pyspark.sql import DataFrame

from tillguard.functions.numeric import text

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT = "coalesce(text, '')"

# Ids may be null or duplicated, so rows use a composite key of id and text hash.
TEXT_HASH = "xxhash64(text) AS text_hash"
ROW_KEYS = ("doc_id", "text_hash")


def ascii_lower(value: str) -> str:
    """Return SQL that lowercases only the ASCII letters A to Z."""
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_words(value: str, pattern: str = WORD_PATTERN) -> str:
    return f"regexp_extract_all({value}, {text(pattern)}, 0)"


def sql_literal(value: object, data_type: str) -> str:
    """Convert nested Python lists and dicts to SQL that the optimizer constant-folds into one literal."""
    return f"from_json({text(json.dumps(value))}, '{data_type}')"


def pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` alongside the input row, which is packed into a struct to avoid column name collisions."""
    return docs.selectExpr("struct(*) AS whole_row", *columns)


def unpack_rows(df: DataFrame) -> DataFrame:
    return df.select("whole_row.*")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column."""
    return df.selectExpr(
        "*", f"explode(array_repeat(0, int({count_column}))) AS _copy"
    ).drop("_copy", count_column)
