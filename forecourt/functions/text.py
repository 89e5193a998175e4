"""Text helpers that Spark SQL has no built-in for.

Unicode normalisation (NFC) has no Spark SQL function, so the name normal form
is a vectorised pandas UDF (Arrow batches, not row-at-a-time). Callers apply
it to distinct values, after pre-aggregation, never to raw sales rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers may not have this package on their path: ship this module's
# functions by value with the tasks that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITE_SPACE_RUN = regex.compile(r"\p{White_Space}+")


def normal_form(text: str | None) -> str | None:
    """NFC, white-space runs made one space, trimmed, lower-cased; '' for blank."""
    if text is None:
        return None
    collapsed = _WHITE_SPACE_RUN.sub(" ", unicodedata.normalize("NFC", text))
    return collapsed.strip(" ").lower()


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_form, na_action="ignore")
