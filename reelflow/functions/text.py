"""Name keys: the form in which two spellings of a name or title count as equal.

Spark has no Unicode normalization function, so the key of a name with letters beyond
ASCII is computed in an Arrow-batched pandas UDF, a short per-value helper.  All other
keys are built-in expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need no copy
# of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name(text: str | None) -> str | None:
    """NFC-normalize, trim, collapse inner white space to one space and case-fold."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def name_key(c) -> Column:
    """Column form of :func:`normalize_name`; only names beyond ASCII are sent to Python."""
    name = F.col(c) if isinstance(c, str) else c
    plain = name.rlike(r"\A\p{ASCII}*\z")
    key = F.trim(F.lower(F.regexp_replace(name, r"[\s\x1c-\x1f]+", " ")))
    return F.when(plain, key).otherwise(_name_key(F.when(~plain, name)))
