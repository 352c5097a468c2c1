"""Row-level column helpers of the feature query."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_event_data(events: DataFrame) -> DataFrame:
    """Lift ``value_prop`` and ``position`` out of ``event_data``.

    Both are NULL when the record itself is NULL; values are not altered, so spellings that
    differ in case, white space or Unicode form stay distinct.
    """
    return events.select(
        "user_id",
        F.col("event_data.value_prop").alias("value_prop"),
        F.col("event_data.position").alias("position"),
        "day",
    )


def zero_fill(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NULL with 0 in the given measure columns only, keeping their types."""
    wanted = set(cols)
    return df.select(
        [
            F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c)
            if c in wanted
            else F.col(c)
            for c in df.columns
        ]
    )


# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@F.pandas_udf(T.StringType())
def normalized_offer(names: pd.Series) -> pd.Series:
    """Offer names in NFC form, without surrounding white space, in lower case; null stays null.

    Spark has no Unicode normal forms.  Each spelling of a batch is worked on once.
    """
    known = {s: unicodedata.normalize("NFC", s).strip(WHITE_SPACE).lower() for s in names.dropna().unique()}
    return names.map(known)
