"""Money arithmetic in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RAW_NUMERIC = "decimal(38,9)"
TOTAL = "decimal(28,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(c, scale: int = 2) -> Column:
    """Decimal text or number as money, rounded half-even to ``scale``."""
    return F.bround(_col(c).cast("decimal(38,9)"), scale).cast(f"decimal(18,{scale})")


def try_amount(c, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text as a number; text that does not convert gives null."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def line_total(price, quantity) -> Column:
    """Unit price times quantity, to cents, halves away from zero."""
    return F.round(_col(price) * _col(quantity), 2).cast(MONEY)


def round_cents_half_even(c) -> Column:
    """Round to cents with ties to even."""
    return F.bround(_col(c), 2).cast(MONEY)


def sum_total(c) -> Column:
    """Sum of money as ``decimal(28,2)``."""
    return F.sum(_col(c)).cast(TOTAL)


def nan_to_null(df):
    """Every NaN in a floating-point column becomes null, as a writer of nulls expects."""
    from pyspark.sql.types import DoubleType, FloatType
    return df.select(*[
        (F.when(~F.isnan(f.name), F.col(f.name)) if isinstance(f.dataType, (DoubleType, FloatType))
         else F.col(f.name)).alias(f.name) for f in df.schema.fields])
