"""Column-set checks and projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """The input lacks columns the job needs."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail listing every missing column name, sorted."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def project_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in order; a missing one is an error."""
    require_columns(df, columns)
    return df.select(*columns)


def fill_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add absent schema columns as typed nulls and order columns as the schema."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def map_columns(df: DataFrame, renames: Mapping[str, str], constants: Mapping[str, object]) -> DataFrame:
    """Rename source fields and add per-feed constant columns."""
    out = df.withColumnsRenamed(dict(renames)) if renames else df
    return out.withColumns({k: F.lit(v) for k, v in constants.items()}) if constants else out
