"""Label handling for the warehouse and the defect reports."""

from __future__ import annotations

from unicodedata import category, normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Warehouse label columns hold at most this many characters.
LABEL_WIDTH = 100


def cut_label(column: Column | str, width: int = LABEL_WIDTH) -> Column:
    """First ``width`` Unicode characters of a label; NULL stays NULL."""
    column = F.col(column) if isinstance(column, str) else column
    return F.substring(column, 1, width)


# Unicode white space at either end of a text; zero-width spaces are none.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def defect_class(column: Column | str) -> Column:
    """Defect type folded for reporting.

    Edge white space (any in Unicode) is removed and the text
    lower-cased; NULL or empty becomes 'unknown'. Accents and zero-width
    spaces inside are kept, so those variants stay apart.
    """
    column = F.col(column) if isinstance(column, str) else column
    trimmed = F.lower(F.regexp_replace(column, EDGE_SPACE, ""))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("unknown")).otherwise(trimmed)


def plain_spelling(text: str) -> str:
    """A text without accents, invisible format characters, white space at its ends and differences of case."""
    letters = [c for c in normalize("NFD", text) if category(c)[0] != "M" and category(c) != "Cf"]
    return "".join(letters).strip().casefold()


@F.pandas_udf(StringType())
def plain_spellings(texts: pd.Series) -> pd.Series:
    """``plain_spelling`` of each text. Spark has no function that takes characters apart; call it on distinct values."""
    return texts.map(plain_spelling, na_action="ignore")
