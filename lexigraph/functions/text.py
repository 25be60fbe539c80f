"""Column expressions for tokenizing and normalizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, carriage return and form feed.
# Vertical tab and Unicode spaces are treated as word characters.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Captures a token without its leading and trailing punctuation.
_STRIP_PUNCTUATION_PATTERN = r"(?s)\A\p{P}*+(.*\P{P})?"


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving order, case and punctuation. Null input returns null."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_word(text: Column) -> Column:
    """Check whether the entire text is exactly one word."""
    return text.rlike(rf"\A{WORD_PATTERN}\z")


def folded(token: Column | str) -> Column:
    """Lowercase the token and strip surrounding punctuation. The result may be empty."""
    stripped = F.regexp_extract(token, _STRIP_PUNCTUATION_PATTERN, 1)
    # Under the default collation, lower() would depend on each executor's JVM locale.
    return F.lower(F.collate(stripped, "UNICODE")).cast("string")
