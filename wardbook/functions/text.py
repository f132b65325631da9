"""Cleaning and normalization of Vietnamese text entered by sellers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from wardbook.functions.columns import ColumnOrName, as_column

PADDING = " \N{NO-BREAK SPACE}\t"
LINE_BREAKS = "\r\n"
# Matches anything except Latin letters, common punctuation and emoji, which NFC leaves unchanged.
_NFC_CANDIDATE_PATTERN = r"[^\x00-\u02FF\u1E00-\u1EFF\u2010-\u2027\x{1F300}-\x{1FAFF}]"


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark.

    The call uses reflection, so it is made only for the few strings that it could change.
    Spark treats a Java call as non-deterministic: select it as a column before grouping or joining on it.
    """
    text = as_column(text)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(text.rlike(_NFC_CANDIDATE_PATTERN), normalized).otherwise(text)


def clean_text(text: ColumnOrName) -> Column:
    """Trim and NFC-normalize text; null if the result is empty."""
    trimmed = btrim(text, lit(PADDING))
    return when(trimmed != "", normalize_nfc(trimmed))


def normalize_key(text: ColumnOrName) -> Column:
    """Apply ``clean_text`` and lowercase the result, for use as a join or grouping key."""
    return lower(clean_text(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is empty or contains only padding and line breaks; null for null input."""
    return btrim(text, lit(PADDING + LINE_BREAKS)) == ""


def words(text: ColumnOrName) -> Column:
    """Apply ``normalize_key`` and tokenize into runs of letters and runs of digits; empty for null input."""
    return regexp_extract_all(
        coalesce(normalize_key(text), lit("")), lit(r"[\p{L}\p{M}]+|\p{N}+"), 0
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Hash a text's ``words`` so that duplicates match regardless of case and spacing; null if it has no words."""
    return when(as_column(text).rlike(r"[\p{L}\p{N}]"), xxhash64(words(text)))
