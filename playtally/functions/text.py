"""Column expressions for normalizing titles and formatting labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring,
    translate,
    upper,
    when,
)

# The lookbehind avoids rescanning long runs of internal whitespace at every position.
_SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE_PATTERN, "")


def normalize_name(name: Column | str) -> Column:
    """Lowercase and strip a title for matching across sources."""
    return strip(lower(name))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, else null. Casts alone are too lenient."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def title_label(name: Column | str) -> Column:
    """Show ``total_spent_usd`` as ``Total Spent Usd``."""
    return initcap(translate(name, "_", " "))


def signed_label(number: Column | str, digits: int = 2) -> Column:
    """Format a number with its sign and a fixed number of decimals, such as ``+0.40``."""
    return format_string(f"%+.{digits}f", number)


def count_label(count: Column | str) -> Column:
    """Format a count with thousands separators, such as ``12,345``."""
    return format_number(count, 0)
