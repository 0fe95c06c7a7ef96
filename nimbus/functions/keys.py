"""Surrogate keys for places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a location key's hash input.
KEY_SEPARATOR = "||"


def location_key(name="name", region="region", country="country") -> Column:
    """Lower-case hex MD5 of the non-NULL parts joined by ``||``.

    NULL parts are skipped (as ``concat_ws`` does) and empty strings are kept,
    so keys stay compatible with tables built by earlier versions of the
    pipeline. Text is hashed as given: no trimming or case folding.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, _c(name), _c(region), _c(country)))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x
