"""Warehouse table definitions. A table named after a ``Books`` dataset can be read in place of that dataset."""

from __future__ import annotations

from marginloom.operators.joins import BLOCK_KEY, LINE_BLOCK
from marginloom.sources.requests import DETAIL_SCHEMA
from marginloom.storage.warehouse import Table

MONEY = "DECIMAL(18, 2)"
QTY = "DECIMAL(18, 4)"
HIGH_PRECISION = "DECIMAL(28, 8)"
MONTH_PARTITION_COLS = ("year", "month")
YEAR_PARTITION_COLS = ("year",)
# Join key of the line-level fact tables. Keeps a small document in one bucket and spreads a huge one to avoid skew.
LINE_BUCKET_COLS = BLOCK_KEY
_LINE_BLOCK_DERIVED_COLS = (("line_block", LINE_BLOCK),)

_ITEM_MONTH_DDL = "item STRING, year INT, month INT"
_LINE_DDL = f"""sale_doc_id BIGINT, line_no INT, year INT, month INT, item STRING, item_kind STRING, qty {QTY},
    revenue {MONEY}"""
_MARGINS_DDL = f"mdc1 {MONEY}, mdc2 {MONEY}, mdc3 {MONEY}"
_MOVEMENTS_DDL = f"""bought_qty {QTY}, pure_value {HIGH_PRECISION}, charge_value {HIGH_PRECISION}, sold_qty {QTY}, returned_qty {QTY},
    adjusted_qty {QTY}, transfer_qty {QTY}"""
_ERP_HISTORY_DDL = f"{_ITEM_MONTH_DDL}, opening_qty {QTY}, closing_qty {QTY}, closing_value {MONEY}, cost {QTY}"
_WATERMARK_DDL = "source STRING, block BIGINT, checksum DECIMAL(38, 0)"

# Loaded from files.
CARRIER_SHIPMENTS = Table(
    "carrier_shipments",
    f"""file_id BIGINT, record_no INT, year INT, month INT, carrier STRING, destination STRING, shipped_on DATE,
    shipment_type STRING, customer_category STRING, order_ref STRING, recipient STRING, province STRING,
    region STRING, nation STRING, parcels INT, weight DECIMAL(18, 3), volume DECIMAL(18, 3), freight {MONEY},
    extras {MONEY}, total {MONEY}, loaded_at TIMESTAMP""",
    MONTH_PARTITION_COLS,
)
TARIFF = Table(
    "tariff",
    f"""file_id BIGINT, record_no INT, channel STRING, area STRING, weight_from DECIMAL(10, 3),
    weight_to DECIMAL(10, 3), cost {MONEY}, valid_from DATE, note STRING, loaded_at TIMESTAMP""",
)
FX_QUOTES = Table(
    "fx_quotes",
    "rate_date DATE, currency STRING, rate DECIMAL(18, 6), file_id BIGINT, position INT, loaded_at TIMESTAMP",
)
REQUEST_LOG = Table(
    "request_log",
    f"""file_id BIGINT, line_no INT, request_id BIGINT, requested_at TIMESTAMP, action STRING, user_name STRING,
    remove BOOLEAN, {DETAIL_SCHEMA}""",
)
FILE_PROBLEMS = Table(
    "file_problems",
    "kind STRING, file_id BIGINT, record_no INT, reason STRING",
    ("kind",),
)

# Manually maintained.
COMPONENT_REGISTRY = Table(
    "component_registry",
    "code STRING, level INT, cost_group STRING, sign INT, active BOOLEAN, method STRING",
)
ACCOUNT_MAP = Table("account_map", "account STRING, component STRING, role STRING")
COMMISSION_RULES = Table(
    "commission_rules",
    """rule_id BIGINT, channel STRING, area STRING, item_type STRING, rate DECIMAL(12, 4),
    recovery_pct DECIMAL(9, 4), valid_from DATE""",
)
OPENING_OVERRIDES = Table(
    "opening_overrides",
    f"item STRING, year INT, qty {QTY}, pure_cost {QTY}, charge_cost {QTY}, source STRING",
    YEAR_PARTITION_COLS,
)
CLOSED_MONTHS = Table(
    "closed_months", "year INT, month INT, user_name STRING, decided_at TIMESTAMP"
)
CERTIFICATIONS = Table(
    "certifications",
    f"{_ITEM_MONTH_DDL}, state STRING, note STRING, user_name STRING, decided_at TIMESTAMP",
    MONTH_PARTITION_COLS,
)

# Costs.
MOVEMENTS = Table(
    "movements",
    f"{_ITEM_MONTH_DDL}, {_MOVEMENTS_DDL}, last_created_at TIMESTAMP",
    MONTH_PARTITION_COLS,
)
COST_HISTORY = Table(
    "cost_history",
    f"""{_ITEM_MONTH_DDL}, opening_qty {QTY}, opening_value DOUBLE, {_MOVEMENTS_DDL}, closing_qty {QTY},
    closing_value DOUBLE, pure_cost DOUBLE, charge_cost DOUBLE, unit_cost DOUBLE, erp_cost {QTY},
    opening_pure_value DOUBLE""",
    YEAR_PARTITION_COLS,
)
CERTIFIED_COSTS = Table(
    "certified_costs",
    f"{_ITEM_MONTH_DDL}, cost_type STRING, cost {QTY}, leaves INT, cost_month DATE",
    MONTH_PARTITION_COLS,
)
EXCEPTION_LOG = Table(
    "exception_log",
    f"""{_ITEM_MONTH_DDL}, exception_type STRING, culprit STRING, valid_leaves INT, leaves INT, state STRING,
    detected_at TIMESTAMP, resolved_at TIMESTAMP""",
    MONTH_PARTITION_COLS,
)
COST_CONTROL = Table(
    "cost_control",
    "year INT, month INT, stock_items BIGINT, kits BIGINT, open_exceptions BIGINT, status STRING",
)
ERP_HISTORY_CORRECTED = Table(
    "erp_history_corrected", _ERP_HISTORY_DDL, MONTH_PARTITION_COLS
)
ORIGINAL_DECEMBERS = Table("original_decembers", _ERP_HISTORY_DDL, YEAR_PARTITION_COLS)

# Margins.
SALES_LINES = Table(
    "sales_lines",
    f"""{_LINE_DDL}, taxable_amount {MONEY}, unit_weight DECIMAL(18, 9), item_type STRING, agent_commission {MONEY},
    legacy STRUCT<material: {MONEY}, commission: {MONEY}, platform: {MONEY}, agent: {MONEY}>, doc_type INT,
    doc_date DATE, customer STRING, category STRING, project_code STRING, credit_group STRING, payment STRING,
    store STRING, country STRING, channel STRING, country_name STRING, line_block INT""",
    MONTH_PARTITION_COLS,
    LINE_BUCKET_COLS,
    _LINE_BLOCK_DERIVED_COLS,
)
COMPONENT_LINES = Table(
    "component_lines",
    f"""sale_doc_id BIGINT, line_no INT, year INT, month INT, component STRING, amount {MONEY}, origin STRING,
    cost_type STRING, rule_id BIGINT, tier INT, category STRING, line_block INT""",
    ("component", *MONTH_PARTITION_COLS),
    LINE_BUCKET_COLS,
    _LINE_BLOCK_DERIVED_COLS,
)
LINE_MARGINS = Table(
    "line_margins",
    f"{_LINE_DDL}, {_MARGINS_DDL}, component_count INT, doc_type INT, customer STRING, channel STRING, line_block INT",
    MONTH_PARTITION_COLS,
    LINE_BUCKET_COLS,
    _LINE_BLOCK_DERIVED_COLS,
)
MARGIN_CONTROL = Table(
    "margin_control",
    f"year INT, month INT, line_count BIGINT, component_rows BIGINT, revenue {MONEY}, {_MARGINS_DDL}, cost_warning BOOLEAN",
)
LEGACY_COST_SPLIT = Table(
    "legacy_cost_split",
    f"""sale_doc_id BIGINT, line_no INT, year INT, month INT, item STRING, commission {MONEY}, platform_fee {MONEY},
    agent_commission {MONEY}, collection_fee {MONEY}, insurance {MONEY}, interest {MONEY}, packaging {MONEY},
    logistics {MONEY}, bonus {MONEY}, duty {MONEY}, inbound_freight {MONEY}, freight {MONEY},
    recovered_freight {MONEY}, standard_material {MONEY}, monthly_material {MONEY}""",
    MONTH_PARTITION_COLS,
)
SALES_EXTRACT = Table(
    "sales_extract",
    f"""{_LINE_DDL}, doc_date DATE, quarter INT, week INT, document_type STRING, customer STRING, store STRING,
    category STRING, channel STRING, department STRING, brand STRING, agent STRING, item_type STRING,
    product_line STRING, supplier STRING, supplier_name STRING, carrier STRING, ship_country STRING,
    ship_province STRING, region STRING, cost_of_sales {MONEY}, commercial_charges {MONEY}""",
    MONTH_PARTITION_COLS,
)

# Links.
ORDER_BRIDGE = Table(
    "order_bridge",
    "order_id BIGINT, order_no STRING, route INT, invoice_id BIGINT, invoice_date DATE, mode STRING",
)
ORDER_BRIDGE_WATERMARK = Table("order_bridge_watermark", _WATERMARK_DDL)
LINK_WATERMARKS = Table(
    "link_watermarks",
    f"{_WATERMARK_DDL}, links STRING, link_year INT",
    ("links", "link_year"),
)
SHIPMENT_LINKS = Table(
    "shipment_links",
    """entry_id BIGINT, customer STRING, shipped_on DATE, order_id BIGINT, order_no STRING, invoice_id BIGINT,
    invoice_date DATE, mode STRING, link_year INT""",
    ("link_year",),
)
NOTE_LINKS = Table(
    "note_links",
    "note_id BIGINT, note_date DATE, invoice_id BIGINT, invoice_date DATE, mode STRING, link_year INT",
    ("link_year",),
)
RECEIPT_LINKS = Table(
    "receipt_links",
    f"entry_id BIGINT, received_on DATE, value {HIGH_PRECISION}, invoice_id BIGINT, accrued_on DATE, link_year INT",
    ("link_year",),
)
SUBSTITUTIONS = Table(
    "substitutions",
    """entry_id BIGINT, invoice_id BIGINT, shipped_on DATE, original_items STRING, substitute_items STRING,
    shipped_value DOUBLE, invoiced_value DOUBLE, delta DOUBLE, link_year INT""",
    ("link_year",),
)
MATCH_PROPOSALS = Table(
    "match_proposals",
    """entry_id BIGINT, invoice_id BIGINT, customer STRING, shipped_on DATE, days_apart INT, common_items INT,
    candidates INT, state STRING, link_year INT""",
    ("link_year",),
)

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
