"""Column expressions for small arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size


def elements_after(array_col: str, index_col: str) -> Column:
    """Return the array elements after the zero-based position in ``index_col``."""
    return F.slice(array_col, col(index_col) + 2, size(array_col))
