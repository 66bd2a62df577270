"""Text normal form used for lenient title matching.

The normal form is Unicode NFKC, then full case folding, then surrounding white
space removed and inner white-space runs collapsed to one space.  Spark has no
NFKC or full case folding expression, so this is the one vectorised pandas UDF
of the library; it is applied to distinct titles only, never per play.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form_text(s: str | None) -> str | None:
    """The title normal form of one string (None stays None)."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFKC", s).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(normal_form_text, na_action="ignore")


def normal_form(c: Column | str) -> Column:
    """The title normal form of a text column; null stays null."""
    return _normal_form(F.col(c) if isinstance(c, str) else c)
