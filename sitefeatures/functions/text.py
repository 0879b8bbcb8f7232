"""Text rules for names and industry codes, as column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Industry code lengths: NAICS codes are 8 digits and SIC codes 6 in the listing.
CODE_LENGTHS = {"NAICS": 8, "SIC": 6}
CODE_COLUMNS = {"NAICS": "naics", "SIC": "sic"}


def check_code(code_type: str, code: str) -> str:
    """Validate an industry code argument; returns the code without surrounding spaces.

    ``code_type`` must be 'NAICS' or 'SIC'. After trimming spaces the code must be
    only ASCII digits, 8 long for NAICS and 6 for SIC. Leading zeros are kept.
    """
    if code_type not in CODE_LENGTHS:
        raise ValueError(f"code_type must be 'NAICS' or 'SIC', got {code_type!r}")
    if not isinstance(code, str):
        raise ValueError("code must be a string")
    cleaned = code.strip(" ")
    want = CODE_LENGTHS[code_type]
    if len(cleaned) != want or not all("0" <= ch <= "9" for ch in cleaned):
        raise ValueError(f"{code_type} code must be {want} ASCII digits, got {code!r}")
    return cleaned


def ascii_digits(col: Column) -> Column:
    r"""True when the string is one or more ASCII digits (no trailing newline)."""
    return col.rlike(r"\A[0-9]+\z")


def clean_code(col: Column, length: int) -> Column:
    """The code without surrounding white space when it is exactly ``length`` ASCII digits."""
    stripped = F.regexp_replace(col, r"(?U)\A\s+|\s+\z", "")
    return F.when(ascii_digits(stripped) & (F.length(stripped) == length), stripped)


def brand_match(coname: Column, brand: str) -> Column:
    """Whether a company name is the brand, ignoring surrounding white space and case."""
    return F.lower(F.trim(coname, F.lit(" \t\n\r\f\v\u00a0"))) == F.lit(brand.strip().lower())


def _jvm_name_key(col: Column) -> Column:
    collapsed = F.regexp_replace(F.regexp_replace(col, r"(?U)\A\s+|\s+\z", ""), r"(?U)\s+", " ")
    key = F.lower(collapsed)
    return F.when(key == "", F.lit(None)).otherwise(key)


def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def with_name_key(df, src: str = "coname", out: str = "name_key"):
    """Add ``out``: the normalised company name of ``src`` (trimmed, inner white space collapsed,
    Unicode NFC, lower case; null or blank names give null).

    Spark has no function for Unicode normal forms, so names pass through an Arrow-batched
    helper: count rows by stored name first, then normalise the few names left.
    """
    return df.withColumn(out, _jvm_name_key(F.pandas_udf(_nfc, "string")(F.col(src))))
