"""Text normalisation for matching titles and artist credits."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    pandas_udf,
    regexp_replace,
    split,
    transform,
    trim,
)

# Marks a featured artist in a credit. "&" is excluded because it is part of many artist names.
FEATURING_PATTERN = r"(?:feat\.?|ft\.|featuring)\s+"

# Combining accents of the Latin, Greek and Cyrillic scripts.
DIACRITICS_PATTERN = r"\p{InCombiningDiacriticalMarks}"


def loose_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``."""
    return lower(trim(text))


def name_key(text: Column | str) -> Column:
    """Build a match key that ignores case, accents, Unicode composition and extra whitespace."""

    # Spark has no built-in for Unicode normalisation.
    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKD")

    unaccented = regexp_replace(decompose(text), DIACRITICS_PATTERN, "")
    return loose_text(regexp_replace(unaccented, r"\s+", " "))


def parse_credited_names(credit: Column | str) -> Column:
    """Split a credit like ``A feat. B`` or ``A (feat. B)`` into artist names, lead artist first."""
    unbracketed = regexp_replace(
        credit, rf"(?i)[(\[]({FEATURING_PATTERN}[^)\]]*)[)\]]", " $1"
    )
    return transform(
        split(unbracketed, rf"(?i)\s{FEATURING_PATTERN}"), lambda name: trim(name)
    )
