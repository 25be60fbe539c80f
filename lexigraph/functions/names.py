"""Column expressions for page names and whitespace-delimited lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = r"[ \t\n\x0B\f\r]"


def split_fields(line: Column | str) -> Column:
    """Split a line into its non-empty fields, preserving order."""
    return F.array_remove(F.split(line, _WHITE_SPACE), "")


def is_page_name(name: Column) -> Column:
    """Check that the name is non-null, non-empty and has no delimiters. Never returns null."""
    return name.isNotNull() & (name != "") & ~name.rlike(_WHITE_SPACE)


def extract_site(page: Column | str) -> Column:
    """Return the part of a page name before the first slash, or the whole name if it has none."""
    return F.substring_index(page, "/", 1)
