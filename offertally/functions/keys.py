"""Normal forms of key strings.

The running statistics compare keys as exact strings, so 'Lisboa',
'lisboa', ' Lisboa' and a decomposed-accent spelling are separate keys.  The
normal form used to find such variants is: Unicode NFC, white space removed
at both ends, then full Unicode case folding.  Spark has no NFC function,
so this is a vectorised pandas UDF -- meant for distinct key values, not for
every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def normal_form_udf(values: pd.Series) -> pd.Series:
    return values.map(normal_form, na_action="ignore")
