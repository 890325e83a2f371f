"""Parse the numeric result a measurement reports from its source text.

The document reports the number spelled in ``value_source_value``; ``value_as_number`` only
says that the row is numeric. The text must be an optional sign and ASCII digits, or a
decimal with a point (digits on at least one side) and an optional exponent. Anything else
(``1e3``, ``<5``, ``NaN``, ``1,5``, non-ASCII digits, ``++3``) does not parse, and neither
does a number too large for a double. A plain cast would accept several of those, so the
text is matched first and only the matched part is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then an integer, or a decimal with digits on at least one side of the point
# and an optional exponent; surrounding white space is allowed.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+|(?:[0-9]+\.[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))\s*$"

_INFINITY = float("inf")


def parse_number(text: Column) -> Column:
    """The value of ``text`` as a double, or NULL when it is NULL, malformed or overflows."""
    matched = F.regexp_extract(text, NUMBER_PATTERN, 1)
    value = F.when(text.rlike(NUMBER_PATTERN), matched.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INFINITY), value)
