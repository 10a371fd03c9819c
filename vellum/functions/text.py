"""String expressions shared by rendering and cleaning.

All helpers return Spark ``Column`` expressions that run inside the JVM, except
:func:`remove_diacritics`, which needs Unicode normalisation that Spark SQL lacks and is a
vectorised pandas UDF.  Semantics follow the behaviour exports have always had for these
cleaning options (PHP string functions), e.g. ``trim`` also removes tabs, newlines, NUL and
vertical tabs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by trimming: space, tab, newline, carriage return, NUL, vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

# Leading number: optional blanks, sign, digits with optional fraction, optional exponent.
LEADING_NUMBER = r"^[ \t\n\r\u000b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# HTML comments and tags; an unclosed comment or tag runs to the end of the text.
TAG_PATTERN = r"(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def php_trim(c: Column | str) -> Column:
    """Trim blanks, tabs, newlines, carriage returns, NUL and vertical tabs at both ends."""
    return F.btrim(col_(c), F.lit(TRIM_CHARS))


def escape_html(c: Column | str) -> Column:
    """Escape ``& < > " '`` (ampersand first; the apostrophe as ``&#039;``)."""
    x = col_(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    x = F.replace(x, F.lit('"'), F.lit("&quot;"))
    return F.replace(x, F.lit("'"), F.lit("&#039;"))


def strip_tags(c: Column | str) -> Column:
    """Remove HTML comments and tags."""
    return F.regexp_replace(col_(c), TAG_PATTERN, "")


def ucfirst(c: Column | str) -> Column:
    """Upper-case the first character, keep the rest unchanged."""
    x = col_(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.substring(x, 2, 2_147_483_647))


def alphanumeric(c: Column | str) -> Column:
    """Turn every run of characters other than letters, digits and ``-`` into one space."""
    return F.regexp_replace(col_(c), r"[^\p{L}\p{N}-]+", " ")


def alphabetic(c: Column | str) -> Column:
    """:func:`alphanumeric`, then delete every run of digits."""
    return F.regexp_replace(alphanumeric(c), r"\p{N}+", "")


def leading_integer(c: Column | str) -> Column:
    """Integer value of the leading number of a text, truncated toward zero; 0 when none.

    ``'1e3'`` gives 1000, ``'70-80'`` gives 70, ``'ca. 200'`` gives 0.
    """
    num = F.regexp_extract(col_(c), LEADING_NUMBER, 1)
    as_double = num.try_cast("double")
    truncated = F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double))
    # Whole numbers are read exactly; a double would round those above 2**53.
    return F.coalesce(num.try_cast("bigint"), truncated.try_cast("bigint"), F.lit(0).cast("bigint"))


def php_truthy(c: Column | str) -> Column:
    """``'false'`` for null, ``''`` and ``'0'``; ``'true'`` for anything else."""
    x = col_(c)
    return F.when(x.isNull() | x.isin("", "0"), F.lit("false")).otherwise(F.lit("true"))


def _strip_marks(text: str | None) -> str | None:
    if text is None or text == "":
        return text
    decomposed = unicodedata.normalize("NFD", text)
    kept = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return unicodedata.normalize("NFC", kept)


@F.pandas_udf(T.StringType())
def remove_diacritics(s: pd.Series) -> pd.Series:
    """Decompose (NFD), drop non-spacing marks (category Mn), recompose (NFC)."""
    return s.map(_strip_marks, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_key(s: pd.Series) -> pd.Series:
    """Case- and accent-insensitive matching key: folded case (``ß`` matches ``SS``) without diacritics."""
    return s.map(lambda text: _strip_marks(text.casefold()).casefold(), na_action="ignore")
