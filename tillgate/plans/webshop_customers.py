"""Web-shop customer jobs: cleaning customer drops into the raw customer table,
resolving repeats to current rows, history, identities and the customer dimension.

Each ``drop_file`` is one batch.  A batch with a row whose cleaned id is null
is rejected whole and set aside; other batches load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..contracts import contract
from ..functions.json import is_json_object, json_fields
from ..functions.lineage import ingestion_uuid, load_id, session_file, short_hash
from ..functions.text import clean_string, is_blank, strip_text, verified_email_flag
from ..functions.time import parse_instant, path_hour
from ..operators.columns import require_columns
from ..operators.history import change_versions
from ..operators.identity import connected_components
from ..session import prepare, stored, work_path
from ..sinks.erasure import hide_erased
from ..sinks.tables import (append_partitions, assert_loaded, ensure_table, path_exists, read_table_at,
                            replace_table, require_rows)
from ..sources.tables import read_table

RAW_CUSTOMER = contract("raw_shopify_customer")
# Feed columns a load needs; load_at may be absent from a drop.
REQUIRED_FEED_COLUMNS = ("ingested_at", "id", "email", "verified_email", "addresses_json", "load_id",
                         "session_id", "source_file", "source_ts", "ingestion_uuid", "drop_file")
# An address for buyers with none on file.
UNKNOWN_ADDRESS = '{"street": "Unknown", "zip_code": "UNKNOWN", "city": "Unknown", "country": "Unknown"}'


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_feed")


def cleaned_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with cleaned text, the verified flag, parsed ``source_ts``
    (null when unparseable) and ``ingested_at`` = the drop's hour."""
    return feed.withColumns({
        "id": clean_string("id"),
        "email": clean_string("email"),
        "addresses_json": clean_string("addresses_json"),
        "session_id": clean_string("session_id"),
        "verified_email": verified_email_flag("verified_email"),
        "source_ts_raw": F.col("source_ts"),
        "source_ts": parse_instant("source_ts"),
        "ingested_at": path_hour("drop_file"),
    })


def customer_rows(feed: DataFrame) -> DataFrame:
    """Raw customer table rows for every feed row, repeats kept, lineage restamped."""
    require_columns(feed, REQUIRED_FEED_COLUMNS)
    now = F.current_timestamp()
    c = cleaned_feed(feed)
    return c.select(
        "ingested_at", "id", "email", "verified_email", "addresses_json",
        now.alias("load_at"), load_id("drop_file").alias("load_id"), "session_id",
        F.col("drop_file").alias("source_file"),
        F.coalesce(F.col("source_ts"), now).alias("source_ts"),
        ingestion_uuid().alias("ingestion_uuid"),
    )


def split_rejected(rows: DataFrame, batch: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Split rows into loadable batches and whole batches rejected for a null id."""
    bad = rows.where(F.col("id").isNull()).select(batch).distinct()
    return rows.join(bad, batch, "left_anti"), rows.join(bad, batch, "left_semi")


def raw_customer_schema() -> StructType:
    return StructType(RAW_CUSTOMER.nullable_schema().fields + [StructField("dt", DateType(), True)])


def load_webshop_customers(spark: SparkSession, feed: DataFrame, target: str,
                           allow_all_rejected: bool = False) -> DataFrame:
    """Append cleaned customer drops to the raw customer table at ``target``.

    Rejected batches are written, by ``load_id``, to ``<target>_rejected``
    and load nothing.  Loading a drop again replaces its earlier load.
    """
    require_rows(feed, "customer drop input")
    rows = hide_erased(customer_rows(feed), target, "id", ["id", "email", "addresses_json"]).checkpoint()
    good, rejected = split_rejected(rows)
    rejected_path = f"{target}_rejected"
    ensure_table(spark, rejected_path, RAW_CUSTOMER.nullable_schema(), ["load_id"])
    append_partitions(rejected, rejected_path, ["load_id"])
    schema = raw_customer_schema()
    ensure_table(spark, target, schema, ["dt", "load_id"])
    if good.isEmpty() and allow_all_rejected:
        return read_table_at(spark, target, schema).select(*RAW_CUSTOMER.columns)
    append_partitions(good.withColumn("dt", F.to_date("ingested_at")), target, ["dt", "load_id"], sort_by=["id"])
    table = read_table_at(spark, target, schema)
    assert_loaded(table, good.select("load_id").distinct())
    return table.select(*RAW_CUSTOMER.columns)


def ingest_webshop_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean every customer drop and append it to the raw customer table."""
    prepare(spark)
    target = target or work_path(spark, "raw_shopify_customer")
    return load_webshop_customers(spark, customer_feed(spark, root), target)


def quarantine_reasons(feed: DataFrame) -> DataFrame:
    """Each feed row with the reasons it cannot be loaded, in a fixed order."""
    sid = strip_text(F.coalesce("id", F.lit("")))
    reasons = F.array_compact(F.array(
        F.when(sid.isin("", "nan", "none"), F.lit("missing_id")),
        F.when(parse_instant("ingested_at").isNull(), F.lit("bad_ingested_at")),
        F.when(F.col("load_at").isNotNull() & parse_instant("load_at").isNull(), F.lit("bad_load_at")),
    ))
    return feed.withColumn("reasons", reasons)


def quarantine_customer_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set aside customer rows that cannot be loaded, and load the other drops.

    A drop with any such row is rejected whole.  Quarantined rows are written
    with their reasons; rows of clean drops are conformed to the raw contract
    types and appended.
    """
    prepare(spark)
    target = target or work_path(spark, "customer_quarantine")
    checked = quarantine_reasons(customer_feed(spark, root)).checkpoint()
    flagged = checked.where(F.size("reasons") > 0)
    rejects = flagged.groupBy("drop_file").agg(F.count(F.lit(1)).alias("rejected_rows"))
    rejects.write.mode("overwrite").parquet(f"{target}/reject_counts")
    flagged.select("drop_file", "id", "reasons").write.mode("overwrite").parquet(f"{target}/quarantine")
    clean = checked.join(rejects.select("drop_file"), "drop_file", "left_anti")
    conformed = clean.select(
        parse_instant("ingested_at").alias("ingested_at"), "id", "email",
        verified_email_flag("verified_email").alias("verified_email"), "addresses_json",
        parse_instant("load_at").alias("load_at"), "load_id", "session_id", "source_file",
        parse_instant("source_ts").alias("source_ts"), "ingestion_uuid")
    conformed.write.mode("overwrite").parquet(f"{target}/loaded")
    return spark.read.parquet(f"{target}/quarantine")


def current_customers(feed: DataFrame) -> DataFrame:
    """One current row per cleaned customer id, with the number of rows seen.

    Order: greatest drop hour, then source time (null lowest), drop
    modification time, email, address.  A grouped ``max_by`` keeps a hot id
    from landing whole in one task.
    """
    c = cleaned_feed(feed).where(F.col("id").isNotNull())
    order = F.struct("ingested_at", "source_ts", "drop_modified_at", "email", "addresses_json")
    row = F.struct("email", "verified_email", "addresses_json", "source_ts", "ingested_at")
    g = c.groupBy("id").agg(F.max_by(row, order).alias("_r"), F.count(F.lit(1)).alias("versions"))
    return g.select("id", "_r.email", "_r.verified_email", "_r.addresses_json", "_r.source_ts",
                    "_r.ingested_at", "versions")


def latest_customer_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and late customer rows resolved to one current row per id."""
    prepare(spark)
    return current_customers(customer_feed(spark, root))


def customer_email_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each customer's email."""
    prepare(spark)
    c = cleaned_feed(customer_feed(spark, root)).where(F.col("id").isNotNull() & F.col("source_ts").isNotNull())
    v = change_versions(c, key=["id"], order=[F.col("source_ts"), F.col("email")],
                        value=F.col("email"))
    return v.select("id", F.col("version").cast("int").alias("version"), F.col("value").alias("email"),
                    "valid_from", F.col("next_from").alias("valid_to"),
                    F.col("next_from").isNull().alias("is_current"))


def derive_session_ids(spark: SparkSession, root: str) -> DataFrame:
    """Hourly file name, load key and session id derived from each row's source time."""
    prepare(spark)
    feed = customer_feed(spark, root)
    ts = parse_instant("source_ts")
    file = session_file(ts)
    derived_load = short_hash(file)
    derived_session = short_hash(derived_load)
    out = feed.where(ts.isNotNull()).select(
        "source_ts", file.alias("file"), derived_load.alias("derived_load_id"),
        derived_session.alias("derived_session_id"), "load_id", "session_id")
    matches = F.coalesce((F.col("load_id") == F.col("derived_load_id")) &
                         (F.col("session_id") == F.col("derived_session_id")), F.lit(False))
    return out.withColumn("matches", matches)


def latest_drop(feed: DataFrame) -> DataFrame:
    """Rows of the most recently modified drop (ties to the greatest path).

    The latest drop is found by one small aggregate; the rows are then read
    with a pushed-down filter on the drop path.
    """
    top = feed.agg(F.max(F.struct("drop_modified_at", "drop_file")).alias("m")).first()["m"]
    if top is None:
        raise ValueError("no customer drop found")
    return feed.where(F.col("drop_file") == F.lit(top["drop_file"]))


def latest_customer_drop(spark: SparkSession, root: str) -> DataFrame:
    """Only the rows of the most recently modified customer drop."""
    prepare(spark)
    return latest_drop(customer_feed(spark, root)).select("id", "email", "source_ts", "drop_file", "drop_modified_at")


def merge_customer_dimension(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge current customer rows into the customer dimension by customer id.

    Matched ids take the update's email and address where non-null; new ids
    are inserted with only those fields.  ``source`` remembers how a row came
    in (``master``, ``updated``, ``inserted``), so merging the same updates
    again changes nothing.
    """
    if "source" not in dimension.columns:
        dimension = dimension.withColumn("source", F.lit("master"))
    u = updates.select(F.col("id").alias("_u_id"), F.col("email").alias("_u_email"),
                       F.col("addresses_json").alias("_u_address"))
    j = dimension.join(u, dimension["customer_id"] == u["_u_id"], "full_outer")
    in_master = F.col("customer_id").isNotNull()
    in_updates = F.col("_u_id").isNotNull()
    source = (F.when(in_master & in_updates, F.when(F.col("source") == "inserted", "inserted").otherwise("updated"))
              .when(in_master, F.col("source")).otherwise("inserted"))
    return j.select(
        F.coalesce("customer_id", "_u_id").alias("customer_id"), "first_name", "last_name",
        F.coalesce("_u_email", "email").alias("email"), "phone", "country", "city",
        F.coalesce("_u_address", "address_json").alias("address_json"), source.alias("source"))


def upsert_customer_dimension(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest cleaned customer rows merged into the customer dimension at ``target``.

    The dimension starts as the customer master.  Later runs merge into the
    stored table, so customers inserted earlier stay when their drops have left
    the feed; master rows that are new since then are added.
    """
    prepare(spark)
    target = target or work_path(spark, "customer_dimension")
    master = read_table(spark, root, "customer_master")
    updates = current_customers(customer_feed(spark, root))
    dimension = master.withColumn("source", F.lit("master"))
    if path_exists(spark, target):
        known = spark.read.parquet(target)
        dimension = known.unionByName(dimension.join(known, "customer_id", "left_anti").select(known.columns))
    # Stored first, as the table cannot be replaced while it is read.
    replace_table(stored(merge_customer_dimension(dimension, updates), "customer-dimension"), target)
    return spark.read.parquet(target)


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the landed customer feed's schema and the raw customer contract."""
    from ..operators.quality import schema_diff
    prepare(spark)
    return schema_diff(spark, customer_feed(spark, root).schema, RAW_CUSTOMER.schema())


# ------------------------------------------------------------- buyer masters


def default_customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every consumer buyer with an address, an explicit unknown one where none is on file."""
    prepare(spark)
    m = read_table(spark, root, "customer_master")
    has = ~is_blank("address_json")
    return m.select("customer_id", F.when(has, F.col("address_json")).otherwise(F.lit(UNKNOWN_ADDRESS)).alias("address_json"),
                    (~has).alias("defaulted"))


def flatten_address(c: str = "address_json") -> list:
    """Street, zip code, city and country parts of an address JSON, and whether it is an object."""
    return json_fields(c, ("street", "zip_code", "city", "country")) + [is_json_object(c).alias("has_address")]


def flatten_customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's address JSON split into street, zip code, city and country."""
    prepare(spark)
    m = read_table(spark, root, "customer_master")
    return m.select("customer_id", *flatten_address("address_json"))


def _email_key(c):
    """Email as a link key: stripped and lower-cased; blank links nothing."""
    return F.when(~is_blank(c), F.lower(strip_text(c)))


def resolve_buyer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Buyer ids grouped into identities by shared email, transitively."""
    prepare(spark)
    norm = _email_key
    customers = read_table(spark, root, "customer_master").select(
        F.col("customer_id").alias("node"), norm("email").alias("link"))
    accounts = read_table(spark, root, "account_master").select(
        F.col("account_id").alias("node"), norm("company_email").alias("link"))
    feed = customer_feed(spark, root).select(clean_string("id").alias("node"),
                                             norm(clean_string("email")).alias("link"))
    edges = customers.unionByName(accounts).unionByName(feed).where(F.col("node").isNotNull())
    comp = connected_components(edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(size, "component").select(F.col("node").alias("buyer_id"),
                                               F.col("component").alias("identity_id"), "group_size")


# ------------------------------------------------------- reference SQL (DuckDB)

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_TOKENS = "('', 'nan', 'none', 'NaN', 'NULL', 'null', 'None', 'N/A', 'n/a', 'NA', '<NA>')"


def clean_text_sql(c: str) -> str:
    """DuckDB text of the feed cleaning of column ``c`` (strip, then missing-value tokens to null)."""
    s = f"regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {s} IN {_TOKENS} THEN NULL ELSE {s} END"


_CLEANED_FEED_SQL = (
    "SELECT " + clean_text_sql("id") + " AS id, " + clean_text_sql("email") + " AS email, "
    "coalesce(lower(regexp_replace(verified_email, '^\\s+|\\s+$', '', 'g')) IN ('true', '1', 'yes', 'y', 't') "
    "OR contains(lower(regexp_replace(verified_email, '^\\s+|\\s+$', '', 'g')), '@'), false) AS verified_email, "
    + clean_text_sql("addresses_json") + " AS addresses_json, "
    f"(CASE WHEN regexp_full_match(source_ts, '{_ISO}') THEN try_cast(source_ts AS TIMESTAMPTZ) END) "
    "AT TIME ZONE 'UTC' AS source_ts, "
    "strptime(regexp_extract(drop_file, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) || ' ' || "
    "regexp_extract(drop_file, 'hr=(\\d{2})', 1) || ':00:00', '%Y-%m-%d %H:%M:%S') AS ingested_at, "
    "drop_modified_at FROM customer_feed")

CURRENT_CUSTOMERS_SQL = r"""
WITH c AS (""" + _CLEANED_FEED_SQL + r"""),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, source_ts DESC NULLS LAST,
                                    drop_modified_at DESC, email DESC NULLS LAST, addresses_json DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY id) AS versions
      FROM c WHERE id IS NOT NULL)
SELECT id, email, verified_email, addresses_json, source_ts, ingested_at, versions FROM r WHERE rn = 1
"""

EMAIL_VERSIONS_SQL = r"""
WITH c AS (""" + _CLEANED_FEED_SQL + r"""),
o AS (SELECT id, email, source_ts, lag(email) OVER w AS prev, row_number() OVER w AS rn
      FROM c WHERE id IS NOT NULL AND source_ts IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY source_ts, email NULLS FIRST)),
g AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM email THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY source_ts, email NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version
      FROM o),
v AS (SELECT id, version, min(email) AS email, min(source_ts) AS valid_from FROM g GROUP BY id, version),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS nxt FROM v)
SELECT id, CAST(version AS INTEGER) AS version, email, valid_from, nxt AS valid_to, nxt IS NULL AS is_current FROM n
"""

SESSION_AUDIT_SQL = r"""
WITH t AS (
  SELECT source_ts, (CASE WHEN regexp_full_match(source_ts, '""" + _ISO + r"""') THEN try_cast(source_ts AS TIMESTAMPTZ) END)
           AT TIME ZONE 'UTC' AS ts, load_id, session_id
  FROM customer_feed),
f AS (SELECT *, 'shopify_customer_' || strftime(ts, '%Y%m%dT%H') || '.csv' AS file FROM t WHERE ts IS NOT NULL),
d AS (SELECT *, substr(sha256(file), 1, 32) AS derived_load_id FROM f),
e AS (SELECT *, substr(sha256(derived_load_id), 1, 32) AS derived_session_id FROM d)
SELECT source_ts, file, derived_load_id, derived_session_id, load_id, session_id,
       coalesce(load_id = derived_load_id AND session_id = derived_session_id, false) AS matches
FROM e
"""

LATEST_DROP_SQL = r"""
WITH m AS (SELECT drop_file FROM customer_feed ORDER BY drop_modified_at DESC, drop_file DESC LIMIT 1)
SELECT id, email, source_ts, drop_file, drop_modified_at AT TIME ZONE 'UTC' AS drop_modified_at
FROM customer_feed WHERE drop_file = (SELECT drop_file FROM m)
"""

DEFAULT_ADDRESSES_SQL = r"""
SELECT customer_id,
       CASE WHEN address_json IS NULL OR regexp_replace(address_json, '^\s+|\s+$', '', 'g') = ''
            THEN '{"street": "Unknown", "zip_code": "UNKNOWN", "city": "Unknown", "country": "Unknown"}'
            ELSE address_json END AS address_json,
       address_json IS NULL OR regexp_replace(address_json, '^\s+|\s+$', '', 'g') = '' AS defaulted
FROM customer_master
"""

ADDRESS_PARTS_SQL = r"""
WITH a AS (SELECT customer_id, address_json,
                  coalesce(CASE WHEN json_valid(address_json) THEN json_type(address_json) = 'OBJECT' END, false) AS obj
           FROM customer_master)
SELECT customer_id,
       CASE WHEN obj THEN json_extract_string(address_json, '$.street') END AS street,
       CASE WHEN obj THEN json_extract_string(address_json, '$.zip_code') END AS zip_code,
       CASE WHEN obj THEN json_extract_string(address_json, '$.city') END AS city,
       CASE WHEN obj THEN json_extract_string(address_json, '$.country') END AS country,
       obj AS has_address
FROM a
"""

MERGED_DIMENSION_SQL = r"""
WITH u AS (""" + CURRENT_CUSTOMERS_SQL + r""")
SELECT coalesce(m.customer_id, u.id) AS customer_id, m.first_name, m.last_name, coalesce(u.email, m.email) AS email,
       m.phone, m.country, m.city, coalesce(u.addresses_json, m.address_json) AS address_json,
       CASE WHEN m.customer_id IS NOT NULL AND u.id IS NOT NULL THEN 'updated'
            WHEN m.customer_id IS NOT NULL THEN 'master' ELSE 'inserted' END AS source
FROM customer_master m FULL OUTER JOIN u ON u.id = m.customer_id
"""

QUARANTINE_SQL = r"""
WITH r AS (
  SELECT drop_file, id, list_filter([
    CASE WHEN regexp_replace(coalesce(id, ''), '^\s+|\s+$', '', 'g') IN ('', 'nan', 'none') THEN 'missing_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(ingested_at, '""" + _ISO + r"""')
                           AND try_cast(ingested_at AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_ingested_at' END,
    CASE WHEN load_at IS NOT NULL AND NOT coalesce(regexp_full_match(load_at, '""" + _ISO + r"""')
                           AND try_cast(load_at AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_load_at' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM customer_feed)
SELECT drop_file, id, reasons FROM r WHERE len(reasons) > 0
"""

CONTRACT_DIFF_SQL = r"""
WITH exp(pos, column_name, t) AS (VALUES
  (1, 'ingested_at', 'timestamp'), (2, 'id', 'string'), (3, 'email', 'string'), (4, 'verified_email', 'boolean'),
  (5, 'addresses_json', 'string'), (6, 'load_at', 'timestamp'), (7, 'load_id', 'string'), (8, 'session_id', 'string'),
  (9, 'source_file', 'string'), (10, 'source_ts', 'timestamp'), (11, 'ingestion_uuid', 'string')),
act AS (
  SELECT ordinal_position AS pos, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS t
  FROM information_schema.columns WHERE table_name = 'customer_feed'),
se AS (SELECT column_name, row_number() OVER (ORDER BY pos) AS rn FROM exp
       WHERE column_name IN (SELECT column_name FROM act)),
sa AS (SELECT column_name, row_number() OVER (ORDER BY pos) AS rn FROM act
       WHERE column_name IN (SELECT column_name FROM exp))
SELECT e.column_name, 'missing' AS kind, e.t AS expected_type, CAST(NULL AS VARCHAR) AS actual_type
FROM exp e WHERE e.column_name NOT IN (SELECT column_name FROM act)
UNION ALL
SELECT e.column_name, 'retyped', e.t, a.t FROM exp e JOIN act a ON a.column_name = e.column_name WHERE e.t <> a.t
UNION ALL
SELECT a.column_name, 'extra', NULL, a.t FROM act a WHERE a.column_name NOT IN (SELECT column_name FROM exp)
UNION ALL
SELECT se.column_name, 'reordered', e.t, a.t
FROM se JOIN sa ON sa.rn = se.rn JOIN exp e ON e.column_name = se.column_name JOIN act a ON a.column_name = se.column_name
WHERE sa.column_name <> se.column_name
"""


def _email_link_sql(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {c} IS NULL OR {s} = '' THEN NULL ELSE lower({s}) END"


BUYER_IDENTITIES_SQL = r"""
WITH RECURSIVE e AS (
  SELECT customer_id AS node, """ + _email_link_sql("email") + r""" AS link FROM customer_master
  UNION ALL SELECT account_id, """ + _email_link_sql("company_email") + r""" FROM account_master
  UNION ALL SELECT """ + clean_text_sql("id") + r""", """ + _email_link_sql(clean_text_sql("email")) + r"""
  FROM customer_feed),
n AS (SELECT DISTINCT node FROM e WHERE node IS NOT NULL),
p AS (SELECT DISTINCT a.node AS x, b.node AS y FROM e a JOIN e b ON a.link = b.link
      WHERE a.node IS NOT NULL AND b.node IS NOT NULL),
r(x, y) AS (SELECT node, node FROM n UNION SELECT r.x, p.y FROM r JOIN p ON p.x = r.y),
c AS (SELECT x AS buyer_id, min(y) AS identity_id FROM r GROUP BY x),
s AS (SELECT identity_id, count(*) AS group_size FROM c GROUP BY identity_id)
SELECT c.buyer_id, c.identity_id, s.group_size FROM c JOIN s ON s.identity_id = c.identity_id
"""

CUSTOMER_VERSIONS_SQL = r"""
WITH c AS (""" + _CLEANED_FEED_SQL + r"""),
r AS (SELECT *, row_number() OVER (PARTITION BY id, source_ts ORDER BY ingested_at DESC, drop_modified_at DESC NULLS LAST,
             email DESC NULLS LAST, addresses_json DESC NULLS LAST, verified_email DESC) AS n
      FROM c WHERE id IS NOT NULL AND source_ts IS NOT NULL),
m AS (SELECT *, {'e': email, 'v': verified_email, 'a': addresses_json} AS said FROM r WHERE n = 1),
s AS (SELECT *, row_number() OVER w = 1 OR said IS DISTINCT FROM lag(said) OVER w AS starts FROM m
      WINDOW w AS (PARTITION BY id ORDER BY source_ts))
SELECT id, source_ts AS valid_from, lead(source_ts) OVER v AS valid_to, lead(source_ts) OVER v IS NULL AS is_current,
       email, verified_email, addresses_json
FROM s WHERE starts WINDOW v AS (PARTITION BY id ORDER BY source_ts)
"""
