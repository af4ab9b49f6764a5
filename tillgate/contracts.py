"""Raw-layer table contracts, declared as data.

Each contract names the table's columns in order (Spark DDL, ``NOT NULL`` where
the table requires a value), the field its day partition derives from, its
cluster keys, primary key, foreign keys and freshness threshold.  Loads,
checks, layout and metadata all read from this one registry.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

LINEAGE = ("load_at", "load_id", "source_file", "source_ts", "ingestion_uuid")


@dataclass(frozen=True)
class RawTable:
    """One raw table: columns, layout and declared keys."""

    name: str
    ddl: str
    day_field: str
    cluster_by: tuple[str, ...] = ()
    primary_key: str | None = None
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    freshness_hours: int | None = None

    def schema(self) -> StructType:
        """The contract as a ``StructType`` (needs an active Spark session)."""
        return _parse_datatype_string(self.ddl)

    def _parts(self) -> list[str]:
        return [p.strip() for p in re.split(r",(?![^()]*\))", self.ddl)]

    @property
    def columns(self) -> list[str]:
        return [part.split()[0] for part in self._parts()]

    @property
    def required(self) -> list[str]:
        return [part.split()[0] for part in self._parts() if part.endswith("NOT NULL")]

    def nullable_schema(self) -> StructType:
        """The contract with every column nullable, as readers see files."""
        return StructType([StructField(f.name, f.dataType, True) for f in self.schema().fields])


TABLES = [
    RawTable(
        'raw_amazon_order',
        'ingested_at timestamp, amazon_order_id string NOT NULL, purchase_date date, last_update_date timestamp, order_status string, fulfillment_channel string, sales_channel string, buyer_name string, buyer_email string, shipping_address_json string, currency string, order_total decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='amazon_order_id',
        foreign_keys=(), freshness_hours=48),
    RawTable(
        'raw_amazon_order_item',
        'ingested_at timestamp, order_date date, order_item_id string NOT NULL, amazon_order_id string NOT NULL, asin string, seller_sku string, quantity_ordered bigint, item_price_amount decimal(38,9), tax_amount decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('amazon_order_id',), primary_key='order_item_id',
        foreign_keys=(('amazon_order_id', 'raw_amazon_order', 'amazon_order_id'),), freshness_hours=None),
    RawTable(
        'raw_amazon_shipment_item',
        'ingested_at timestamp, shipment_item_id string NOT NULL, shipment_id string, amazon_order_id string, ship_date date, delivery_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('amazon_order_id',), primary_key='shipment_item_id',
        foreign_keys=(('amazon_order_id', 'raw_amazon_order', 'amazon_order_id'),), freshness_hours=None),
    RawTable(
        'raw_amazon_settlement_tx',
        'ingested_at timestamp, settlement_id string, posted_date date, transaction_type string, amazon_order_id string, amount decimal(38,9), fee_type string, fee_amount decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('settlement_id', 'amazon_order_id'), primary_key=None,
        foreign_keys=(('amazon_order_id', 'raw_amazon_order', 'amazon_order_id'),), freshness_hours=None),
    RawTable(
        'raw_amazon_catalog',
        'ingested_at timestamp, asin string, seller_sku string, title string, brand string, model string, attributes_json string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('asin', 'seller_sku'), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_amazon_inventory_daily',
        'snapshot_date date, seller_sku string, fulfillment_center_id string, on_hand bigint, reserved bigint, inbound bigint, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='snapshot_date', cluster_by=('seller_sku', 'fulfillment_center_id'), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_amazon_returns',
        'return_date date, amazon_order_id string, sku string, quantity bigint, reason string, status string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='return_date', cluster_by=('amazon_order_id', 'sku'), primary_key=None,
        foreign_keys=(('amazon_order_id', 'raw_amazon_order', 'amazon_order_id'),), freshness_hours=48),
    RawTable(
        'raw_amazon_reimbursements',
        'ingested_at timestamp, reimbursement_id string NOT NULL, amazon_order_id string, amount decimal(38,9), reason string, approval_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='reimbursement_id',
        foreign_keys=(('amazon_order_id', 'raw_amazon_order', 'amazon_order_id'),), freshness_hours=48),
    RawTable(
        'raw_amazon_inventory_aged',
        'snapshot_date date, sku string NOT NULL, quantity bigint, age_category string, storage_fee decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='snapshot_date', cluster_by=('sku',), primary_key=None,
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_amazon_stranded_inventory',
        'ingested_at timestamp, sku string NOT NULL, quantity bigint, reason string, resolution_status string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('sku',), primary_key=None,
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_amazon_storage_fees',
        'fee_date date, sku string, quantity bigint, fee_amount decimal(38,9), currency string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='fee_date', cluster_by=('sku',), primary_key=None,
        foreign_keys=(), freshness_hours=48),
    RawTable(
        'raw_shopify_order',
        'ingested_at timestamp, id string NOT NULL, created_at timestamp, processed_at timestamp, financial_status string, fulfillment_status string, currency string, total_items decimal(38,9), total_price decimal(38,9), customer_id string, source_name string, utm_source string, utm_medium string, utm_campaign string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(('customer_id', 'raw_shopify_customer', 'id'),), freshness_hours=24),
    RawTable(
        'raw_shopify_order_line',
        'ingested_at timestamp, id string NOT NULL, order_id string NOT NULL, product_id string, variant_id string, sku string, quantity bigint, price decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('order_id',), primary_key='id',
        foreign_keys=(('order_id', 'raw_shopify_order', 'id'), ('product_id', 'raw_shopify_product', 'id')), freshness_hours=None),
    RawTable(
        'raw_shopify_fulfillment',
        'ingested_at timestamp, id string NOT NULL, order_id string, status string, tracking_number string, created_at timestamp, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(('order_id', 'raw_shopify_order', 'id'),), freshness_hours=None),
    RawTable(
        'raw_shopify_transaction',
        'ingested_at timestamp, id string NOT NULL, order_id string, kind string, gateway string, amount decimal(38,9), processed_at timestamp, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(('order_id', 'raw_shopify_order', 'id'),), freshness_hours=None),
    RawTable(
        'raw_shopify_customer',
        'ingested_at timestamp, id string NOT NULL, email string, verified_email boolean, addresses_json string, load_at timestamp, load_id string, session_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_shopify_product',
        'ingested_at timestamp, id string NOT NULL, title string, vendor string, product_type string, status string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_shopify_inventory_daily',
        'snapshot_date date, inventory_item_id string, location_id string, available bigint, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='snapshot_date', cluster_by=('inventory_item_id', 'location_id'), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_shopify_refunds',
        'ingested_at timestamp, id string NOT NULL, order_id string, created_at timestamp, amount decimal(38,9), refund_line_items string, transactions string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(('order_id', 'raw_shopify_order', 'id'),), freshness_hours=24),
    RawTable(
        'raw_shopify_discount_codes',
        'ingested_at timestamp, id string NOT NULL, code string, value decimal(38,9), usage_limit string, starts_at timestamp, ends_at timestamp, applies_to string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_shopify_inventory_levels',
        'ingested_at timestamp, inventory_item_id string NOT NULL, location_id string, available bigint, updated_at timestamp, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('inventory_item_id', 'location_id'), primary_key=None,
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_shopify_abandoned_checkouts',
        'ingested_at timestamp, id string NOT NULL, cart_token string, created_at timestamp, updated_at timestamp, total_price decimal(38,9), line_items string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_shopify_locations',
        'ingested_at timestamp, id string NOT NULL, name string, address1 string, city string, country string, active boolean, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='id',
        foreign_keys=(), freshness_hours=48),
    RawTable(
        'raw_pos_receipt',
        'receipt_id string NOT NULL, business_date date, store_id string, transaction_ts timestamp, subtotal decimal(38,9), tax_amount decimal(38,9), total_amount decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='business_date', cluster_by=('store_id',), primary_key='receipt_id',
        foreign_keys=(('store_id', 'raw_pos_store', 'store_id'),), freshness_hours=None),
    RawTable(
        'raw_pos_receipt_line',
        'ingested_at timestamp, receipt_line_id string NOT NULL, receipt_id string NOT NULL, product_id string NOT NULL, quantity bigint, unit_price decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='receipt_line_id',
        foreign_keys=(('receipt_id', 'raw_pos_receipt', 'receipt_id'), ('product_id', 'raw_pos_product', 'product_id')), freshness_hours=None),
    RawTable(
        'raw_pos_tender',
        'ingested_at timestamp, tender_id string NOT NULL, receipt_id string NOT NULL, tender_type string, amount decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='tender_id',
        foreign_keys=(('receipt_id', 'raw_pos_receipt', 'receipt_id'),), freshness_hours=None),
    RawTable(
        'raw_pos_store',
        'ingested_at timestamp, store_id string NOT NULL, store_name string, address_json string, latitude double, longitude double, timezone string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='store_id',
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_pos_inventory_daily',
        'snapshot_date date, store_id string, product_id string NOT NULL, on_hand bigint, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='snapshot_date', cluster_by=('product_id', 'store_id'), primary_key=None,
        foreign_keys=(('store_id', 'raw_pos_store', 'store_id'), ('product_id', 'raw_pos_product', 'product_id')), freshness_hours=None),
    RawTable(
        'raw_pos_returns',
        'ingested_at timestamp, return_id string NOT NULL, receipt_id string, product_id string NOT NULL, quantity bigint, return_date date, reason string, amount decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='return_id',
        foreign_keys=(('receipt_id', 'raw_pos_receipt', 'receipt_id'), ('product_id', 'raw_pos_product', 'product_id')), freshness_hours=24),
    RawTable(
        'raw_pos_product_category',
        'ingested_at timestamp, category_id string NOT NULL, category_name string, description string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='category_id',
        foreign_keys=(), freshness_hours=48),
    RawTable(
        'raw_pos_customer_loyalty',
        'ingested_at timestamp, customer_id string NOT NULL, name string, email string, contact_info string, points_balance decimal(38,9), last_purchase_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='customer_id',
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_pos_purchase_orders',
        'ingested_at timestamp, order_id string NOT NULL, supplier_id string, order_date date, product_id string NOT NULL, quantity bigint, delivery_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='order_id',
        foreign_keys=(('product_id', 'raw_pos_product', 'product_id'),), freshness_hours=48),
    RawTable(
        'raw_pos_discounts',
        'ingested_at timestamp, discount_id string NOT NULL, receipt_id string, type string, value decimal(38,9), applied_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('discount_id', 'receipt_id'), primary_key=None,
        foreign_keys=(('receipt_id', 'raw_pos_receipt', 'receipt_id'),), freshness_hours=24),
    RawTable(
        'raw_pos_product',
        'ingested_at timestamp, product_id string NOT NULL, sku string, product_name string, category_id string NOT NULL, description string, unit_price decimal(38,9), weight double, dimensions string, created_at timestamp, updated_at timestamp, status string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='product_id',
        foreign_keys=(('category_id', 'raw_pos_product_category', 'category_id'),), freshness_hours=48),
    RawTable(
        'raw_wholesale_account',
        'ingested_at timestamp, org_account_id string NOT NULL, account_name string, billing_terms string, credit_limit decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='org_account_id',
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_wholesale_contract',
        'ingested_at timestamp, contract_id string NOT NULL, org_account_id string, start_date date, discount_type string, discount_value bigint, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='contract_id',
        foreign_keys=(('org_account_id', 'raw_wholesale_account', 'org_account_id'),), freshness_hours=None),
    RawTable(
        'raw_wholesale_price_list',
        'ingested_at timestamp, price_list_id string NOT NULL, product_id string, currency string, contract_price decimal(38,9), effective_from date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='price_list_id',
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_wholesale_order',
        'order_id string NOT NULL, order_number string, org_account_id string, order_ts timestamp, status string, currency string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='order_ts', cluster_by=(), primary_key='order_id',
        foreign_keys=(('org_account_id', 'raw_wholesale_account', 'org_account_id'),), freshness_hours=None),
    RawTable(
        'raw_wholesale_order_line',
        'ingested_at timestamp, order_line_id string NOT NULL, order_id string NOT NULL, product_id string, quantity bigint, unit_price decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('order_id',), primary_key='order_line_id',
        foreign_keys=(('order_id', 'raw_wholesale_order', 'order_id'),), freshness_hours=None),
    RawTable(
        'raw_wholesale_shipment_item',
        'ingested_at timestamp, shipment_item_id string NOT NULL, shipment_id string, order_id string, ship_date date, quantity bigint, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('order_id',), primary_key='shipment_item_id',
        foreign_keys=(('order_id', 'raw_wholesale_order', 'order_id'),), freshness_hours=None),
    RawTable(
        'raw_wholesale_invoice',
        'ingested_at timestamp, invoice_id string NOT NULL, order_id string, org_account_id string, invoice_date date, due_date date, amount_due decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='invoice_id',
        foreign_keys=(('org_account_id', 'raw_wholesale_account', 'org_account_id'), ('order_id', 'raw_wholesale_order', 'order_id')), freshness_hours=None),
    RawTable(
        'raw_wholesale_payment_tx',
        'payment_tx_id string NOT NULL, invoice_id string, order_id string, tx_type string, amount decimal(38,9), tx_ts timestamp, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='tx_ts', cluster_by=(), primary_key='payment_tx_id',
        foreign_keys=(('order_id', 'raw_wholesale_order', 'order_id'), ('invoice_id', 'raw_wholesale_invoice', 'invoice_id')), freshness_hours=None),
    RawTable(
        'raw_wholesale_returns',
        'ingested_at timestamp, return_id string NOT NULL, order_id string, product_id string, quantity bigint, return_date date, reason string, amount decimal(38,9), load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='return_id',
        foreign_keys=(('order_id', 'raw_wholesale_order', 'order_id'),), freshness_hours=48),
    RawTable(
        'raw_wholesale_purchase_orders',
        'ingested_at timestamp, po_id string NOT NULL, supplier_id string, order_date date, product_id string, quantity bigint, expected_delivery string, status string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='po_id',
        foreign_keys=(), freshness_hours=48),
    RawTable(
        'raw_wholesale_quotes',
        'ingested_at timestamp, quote_id string NOT NULL, org_account_id string, quote_date date, product_id string, quantity bigint, unit_price decimal(38,9), expiration_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='quote_id',
        foreign_keys=(('org_account_id', 'raw_wholesale_account', 'org_account_id'),), freshness_hours=48),
    RawTable(
        'raw_wholesale_inventory_transactions',
        'ingested_at timestamp, tx_id string NOT NULL, product_id string, location_id string, quantity bigint, tx_type string, tx_date date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('product_id', 'location_id'), primary_key='tx_id',
        foreign_keys=(), freshness_hours=24),
    RawTable(
        'raw_wholesale_warehouse',
        'ingested_at timestamp, warehouse_id string NOT NULL, name string, address string, capacity string, current_utilization string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key='warehouse_id',
        foreign_keys=(), freshness_hours=48),
    RawTable(
        'raw_brand',
        'ingested_at timestamp, brand_id string, brand_name string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('brand_id',), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_supplier',
        'ingested_at timestamp, supplier_id string, supplier_name string, country string, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('supplier_id',), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_campaign',
        'ingested_at timestamp, campaign_id string, name string, channel string, start_ts timestamp, end_ts timestamp, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('campaign_id',), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_promotion',
        'ingested_at timestamp, promotion_id string, promo_code string, promo_type string, discount_type string, discount_value bigint, start_ts timestamp, end_ts timestamp, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=('promotion_id',), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_fx_rate',
        'ingested_at timestamp, from_currency string, to_currency string, rate decimal(38,9), valid_from date, valid_to date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key=None,
        foreign_keys=(), freshness_hours=None),
    RawTable(
        'raw_tax_rule',
        'ingested_at timestamp, jurisdiction string, tax_category string, rate decimal(38,9), valid_from date, valid_to date, load_at timestamp, load_id string, source_file string, source_ts timestamp, ingestion_uuid string',
        day_field='ingested_at', cluster_by=(), primary_key=None,
        foreign_keys=(), freshness_hours=None),
]

BY_NAME = {t.name: t for t in TABLES}


def contract(name: str) -> RawTable:
    """The contract of raw table ``name``."""
    return BY_NAME[name]
