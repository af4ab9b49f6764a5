"""Load lineage: load ids, session ids, row ids and the lineage block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("load_at", "load_id", "source_file", "source_ts", "ingestion_uuid")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_id(key) -> Column:
    """Lower-case hex SHA-256 of the object key (no scheme or bucket)."""
    return F.sha2(_col(key).cast("string"), 256)


def session_file(source_ts) -> Column:
    """Hourly customer file name ``shopify_customer_YYYYMMDDTHH.csv``."""
    return F.concat(F.lit("shopify_customer_"), F.date_format(_col(source_ts), "yyyyMMdd'T'HH"), F.lit(".csv"))


def short_hash(c) -> Column:
    """First 32 hex digits of SHA-256."""
    return F.substring(F.sha2(_col(c), 256), 1, 32)


def ingestion_uuid() -> Column:
    """A random UUID per row."""
    return F.expr("uuid()")


def stamp_lineage(df: DataFrame, *, ingested_at: Column | None, source_file: Column,
                  source_ts: Column | None = None, load_at: Column | None = None) -> DataFrame:
    """Add ``ingested_at`` (when given) and the lineage block.

    ``load_at`` defaults to the load's wall-clock time, ``source_ts`` to
    ``load_at``, and ``load_id`` is the hash of ``source_file``.
    """
    load_at = F.current_timestamp() if load_at is None else load_at
    cols = {}
    if ingested_at is not None:
        cols["ingested_at"] = ingested_at
    cols.update({
        "load_at": load_at,
        "source_file": source_file,
        "load_id": load_id(source_file),
        "source_ts": load_at if source_ts is None else source_ts,
        "ingestion_uuid": ingestion_uuid(),
    })
    return df.withColumns(cols)
