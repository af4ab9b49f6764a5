"""Declarative data checks as DataFrame operators.

Row checks of one table run in one aggregate pass; each check returns the
offending values with their counts, and :func:`summarize` folds them into one
pass/fail row per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType


def _as_text(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType
    if isinstance(t, DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def null_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is null, for every column, in one pass."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "failures").select(
        F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint").alias("failures"))


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in two or more rows."""
    # Values become text only for the report: nearly all of them occur once, and as text they would take far more memory.
    g = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    return g.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), _as_text(g, column).alias("key_value"), "occurrences")


def duplicate_combinations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring twice or more; a null part is ignored.

    Grouping is on the columns themselves, so values holding the separator
    cannot collide; the text key is only for the report.
    """
    cols = list(columns)
    g = (df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
         .where("occurrences > 1"))
    key = F.concat_ws("|", *[_as_text(g, c) for c in cols])
    return g.select(F.lit(table).alias("table_name"), key.alias("key_text"), "occurrences")


def unaccepted_values(df: DataFrame, table: str, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside the accepted set (exact comparison; nulls pass) with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(F.col(column).cast("string").alias("bad_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "rows"))


def orphans(child: DataFrame, relation: str, fk: str, parents: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Non-null child key values matching no row of any parent, with child row counts.

    The child is aggregated to distinct key values first, so the anti joins
    compare one row per value instead of every child row.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
    for parent, pk in parents:
        p = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        keys = keys.join(p, keys["_k"] == p["_pk"], "left_anti")
    return keys.select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("orphan_value"), "rows")


def batch_manifest(df: DataFrame, by: str, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per batch: record count, distinct ``key`` values, the batch's
    column list and the non-null count of each of ``columns``, in one pass."""
    names = F.array(*[F.lit(c) for c in df.columns])
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(key).alias(f"unique_{key}s"),
        *[F.count(c).alias(f"nonnull_{c}") for c in columns]).withColumn("columns", names)


def freshness(df: DataFrame, table: str, field: str, threshold_hours: int, now: Column) -> DataFrame:
    """Newest value of ``field``, its age in hours at ``now`` and warn/pass."""
    agg = df.agg(F.max(field).alias("newest"))
    age = (F.unix_micros(now) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
    return agg.select(F.lit(table).alias("table_name"), "newest",
                      F.lit(threshold_hours).cast("int").alias("threshold_hours"), age.alias("age_hours"),
                      F.when(F.col("newest").isNull() | (age > threshold_hours), "warn").otherwise("pass")
                      .alias("status"))


def schema_diff(spark: SparkSession, actual: StructType, expected: StructType) -> DataFrame:
    """Differences of ``actual`` against the ``expected`` contract.

    ``missing``: contract column absent; ``extra``: column not in the
    contract; ``retyped``: same name, other type; ``reordered``: a shared
    column at another position among the shared columns.
    """
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    rows = []
    for name, t in exp.items():
        if name not in act:
            rows.append((name, "missing", t, None))
        elif act[name] != t:
            rows.append((name, "retyped", t, act[name]))
    rows += [(name, "extra", None, t) for name, t in act.items() if name not in exp]
    shared_exp = [n for n in exp if n in act]
    shared_act = [n for n in act if n in exp]
    rows += [(n, "reordered", exp[n], act[n]) for i, n in enumerate(shared_exp) if shared_act[i] != n]
    return spark.createDataFrame(rows, "column_name string, kind string, expected_type string, actual_type string")


class ConformError(ValueError):
    """A batch holds more rows that do not fit the contract than allowed."""


def conform_errors(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows cast to the contract types, with ``_errors`` listing why a row does not fit.

    A present value that does not convert is ``bad <column>``; a null in a
    required (non-nullable) column is ``null <column>``.  Columns outside the
    contract are dropped; absent ones are null.
    """
    have = set(df.columns)
    cols, errors = [], []
    for f in schema.fields:
        src = F.col(f.name) if f.name in have else F.lit(None)
        val = src.cast(f.dataType) if f.name not in have or df.schema[f.name].dataType == f.dataType \
            else src.try_cast(f.dataType)
        cols.append(val.alias(f.name))
        errors.append(F.when(src.isNotNull() & val.isNull(), F.lit(f"bad {f.name}")))
        if not f.nullable:
            errors.append(F.when(val.isNull(), F.lit(f"null {f.name}")))
    return df.select(*cols, F.array_compact(F.array(*errors)).alias("_errors"))


def conform(df: DataFrame, schema: StructType, max_bad: int = 0) -> DataFrame:
    """Cast a batch to its contract, rejecting it when more than ``max_bad`` rows do not fit.

    The rejected-row count is taken before anything is returned for writing.
    """
    checked = conform_errors(df, schema)
    bad = checked.where(F.size("_errors") > 0).limit(max_bad + 1).count()
    if bad > max_bad:
        raise ConformError(f"batch rejected: more than {max_bad} rows do not fit the contract")
    return checked.drop("_errors")


def summarize(check_rows: DataFrame) -> DataFrame:
    """Add ``status``: pass when ``failures`` is 0, else fail."""
    return check_rows.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
