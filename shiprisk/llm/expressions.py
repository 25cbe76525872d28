"""Column expressions for text. Whitespace is the ASCII space and the control characters from tab to carriage return."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's regex engine matches a class of single characters with one table lookup, but checks each range separately.
WHITE_SPACE = r" \t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Matches any run of whitespace except a single space, which needs no replacement and is by far the most common.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split the text on whitespace into an array of non-empty words."""
    return F.array_remove(
        F.split(
            F.regexp_replace(coalesce_empty(text), f"[{WHITE_SPACE.strip()}]", " "), " "
        ),
        "",
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace, including leading and trailing runs, with a single space."""
    return F.regexp_replace(coalesce_empty(text), _IRREGULAR_SPACE_PATTERN, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions in ``body`` reference it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]
