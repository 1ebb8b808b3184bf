"""Text helpers: byte length and the normalisation used to measure near-miss matches."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.shipping import ship

ship(__name__)


def utf8_bytes(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes (declared widths count bytes, not characters)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.octet_length(x)


def _nfc_trim_lower(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower(),
        na_action="ignore",
    )


@F.pandas_udf(T.StringType())
def _normalize(s: pd.Series) -> pd.Series:
    return _nfc_trim_lower(s)


def normalize_text(c: str | Column) -> Column:
    """Unicode NFC, surrounding white space removed, Unicode lower case.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched pandas UDF; callers
    apply it to distinct keys rather than to every log row.
    """
    x = F.col(c) if isinstance(c, str) else c
    return _normalize(x)
