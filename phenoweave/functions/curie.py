"""Compact term ids (CURIEs) of the form ``vocabulary:code``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def curie(vocabulary: Column, code: Column) -> Column:
    """``vocabulary:code`` with a NULL part taken as empty text, so never NULL.

    An unmatched lookup therefore gives ``':'``. Text is kept exactly as stored.
    """
    return F.concat(F.coalesce(vocabulary, F.lit("")), F.lit(":"), F.coalesce(code, F.lit("")))


def nullable_curie(vocabulary: Column, code: Column) -> Column:
    """Like :func:`curie`, but NULL when the code is NULL (no concept, or one without a code)."""
    return F.when(code.isNotNull(), F.concat(F.coalesce(vocabulary, F.lit("")), F.lit(":"), code))
