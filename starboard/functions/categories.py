"""Parse a business's ``categories`` into labels, or search it as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    rlike,
    split,
    trim,
    try_reflect,
)

UNKNOWN_CATEGORY = "Unknown"
DEFAULT_CATEGORY = "restaurants"

# Ignore case, make \w, \d and \b Unicode-aware, and treat only LF as a line terminator.
_SEARCH_FLAGS = "(?iUd)"

# Rewrites, applied in order, that translate a lower-cased Perl regex to its Java equivalent.
_PERL_TO_JAVA_REWRITES = (
    # Strip leading and trailing whitespace.
    (r"(?U)\A\s+|\s+\z", ""),
    # Hex-escape literal backslashes so that every remaining backslash starts an escape sequence.
    (r"\\\\", r"\\x5c"),
    # Restore the capital in Unicode categories such as \p{L}; other properties need an Is prefix.
    *(
        (rf"\\p(?:\{{{letter}(\w?)\}}|{letter})", rf"\\p{{{letter.upper()}$1}}")
        for letter in "lmnpszc"
    ),
    (r"\\p\{([a-z_]{3,})\}", r"\\p{Is$1}"),
    # Translate POSIX classes inside brackets, such as [[:alpha:]].
    (r"\[:([a-z]+):\](?=.*\])", r"\\p{Is$1}"),
    (r"\[:\^([a-z]+):\](?=.*\])", r"\\P{Is$1}"),
    (r"\{Isascii\}", "{ASCII}"),
    # Rewrite {,n} as {0,n}, and escape literal braces that do not start a quantifier.
    (r"(?<!\\)\{,(?=[0-9]+\})", "{0,"),
    (r"(?<!\\|\\[pPx])\{(?![0-9]+(?:,[0-9]*)?\})", r"\\{"),
)


def fill_unknown_category(categories: Column | str) -> Column:
    """Replace null categories with ``Unknown``; empty strings are unchanged."""
    return coalesce(categories, lit(UNKNOWN_CATEGORY))


def labels(categories: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, lower-cased, non-empty labels."""
    raw_labels = split(trim(lower(fill_unknown_category(categories))), " *, *")
    return array_distinct(array_remove(raw_labels, ""))


def to_search_pattern(category: Column | str) -> Column:
    """Convert a user-supplied category from Perl regex syntax to a case-insensitive Java regex."""
    pattern = lower(category)
    for perl_syntax, java_syntax in _PERL_TO_JAVA_REWRITES:
        pattern = regexp_replace(pattern, perl_syntax, java_syntax)
    return concat(lit(_SEARCH_FLAGS), pattern)


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a pattern from ``to_search_pattern`` compiles; null is invalid."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return compiled.isNotNull()


def matches_category(category: str, categories: Column | str = "categories") -> Column:
    """Check whether ``category`` matches anywhere in ``categories``; ``bar`` matches ``Barbers``."""
    return rlike(fill_unknown_category(categories), to_search_pattern(lit(category)))
