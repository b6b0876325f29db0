"""Schemas and readers for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.sql import literal, aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.storage.files import Files

SCHEMAS = {
    "sale_docs": """
        sale_doc_id BIGINT, doc_no STRING, doc_type INT, doc_date DATE, customer STRING, project_code STRING,
        tax_journal STRING, reason STRING, credit_group STRING, country STRING, payment STRING, store STRING,
        shipping_charge DECIMAL(18, 2), created_at TIMESTAMP""",
    "sale_doc_details": """
        sale_doc_id BIGINT, line_no INT, item STRING, description STRING, qty DECIMAL(18, 4),
        taxable_amount DECIMAL(18, 2), agent_commission DECIMAL(18, 2),
        legacy STRUCT<
            material: DECIMAL(18, 2), commission: DECIMAL(18, 2), platform: DECIMAL(18, 2), agent: DECIMAL(18, 2)>""",
    "sale_orders": """
        order_id BIGINT, order_no STRING, order_date DATE, customer STRING, reason STRING,
        ordered_qty DECIMAL(18, 4), delivered_qty DECIMAL(18, 4), fully_delivered STRING, shipped_on DATE,
        picks ARRAY<STRUCT<estimate: DECIMAL(18, 2), picked_on: DATE, channel: STRING>>""",
    "cross_references": "origin_id BIGINT, origin_type INT, derived_id BIGINT, derived_type INT",
    "stock_entries": """
        entry_id BIGINT, posting_date DATE, movement_type INT, reason STRING, party STRING, doc_no STRING,
        currency STRING, fixing DECIMAL(12, 6), cancelled BOOLEAN, created_at TIMESTAMP,
        entry_lines ARRAY<STRUCT<item: STRING, qty: DECIMAL(18, 4), amount: DECIMAL(18, 2), order_id: BIGINT>>""",
    "purchase_docs": """
        purchase_doc_id BIGINT, doc_type INT, doc_date DATE, doc_no STRING, supplier STRING,
        doc_lines ARRAY<STRUCT<item: STRING, description: STRING, amount: DECIMAL(18, 2)>>""",
    "ledger_lines": """
        journal_id BIGINT, line_no INT, ref_type INT, ref_id BIGINT, posting_date DATE, accrual_date DATE,
        account STRING, side INT, amount DECIMAL(18, 2), party STRING, notes STRING""",
    "item_master": """
        item STRING, description STRING, is_good BOOLEAN, item_type STRING, type_name STRING,
        product_line STRING, line_name STRING, gross_weight DECIMAL(18, 3), supplier STRING, valuation_type INT,
        components ARRAY<STRUCT<item: STRING, qty: DECIMAL(18, 6)>>,
        price_lists ARRAY<STRUCT<
            supplier: STRING, price: DECIMAL(18, 4), discount1: DECIMAL(5, 2), discount2: DECIMAL(5, 2),
            currency: STRING>>,
        balances ARRAY<STRUCT<
            fiscal_year: INT, depot: STRING, opening_qty: DECIMAL(18, 4), book_qty: DECIMAL(18, 4),
            last_cost: DECIMAL(18, 4)>>,
        bins ARRAY<STRUCT<fiscal_year: INT, bin: STRING, opening_qty: DECIMAL(18, 4)>>,
        opening_override STRUCT<qty: DECIMAL(18, 4), pure_cost: DECIMAL(18, 4), charge_cost: DECIMAL(18, 4)>""",
    "erp_wap": """
        item STRING, depot STRING, period_end DATE, opening_qty DECIMAL(18, 4), closing_qty DECIMAL(18, 4),
        closing_value DECIMAL(18, 2), wap_cost DECIMAL(18, 4)""",
    "parties": """
        party STRING, party_type INT, party_name STRING, category STRING, category_notes STRING,
        invoicing_customer STRING, agent STRING, agent_name STRING""",
    "rate_rules": """
        rule_id BIGINT, kind STRING, channel STRING, area STRING, item_type STRING, rate DECIMAL(12, 4),
        recovery_pct DECIMAL(9, 4), valid_from DATE""",
    "landed_files": "file_id BIGINT, kind STRING, file_name STRING, received_at TIMESTAMP, body STRING",
    "sale_doc_shipping": "sale_doc_id BIGINT, carrier STRING, ship_country STRING, ship_province STRING",
    "provinces": "province STRING, region STRING",
    "standard_costs": "item STRING, quarter_end DATE, standard_cost DECIMAL(18, 4)",
    "item_type_rates": """
        item_type STRING, duty DECIMAL(9, 4), inbound_freight DECIMAL(9, 4), freight_b2b DECIMAL(9, 4),
        freight_home DECIMAL(9, 4), freight_abroad DECIMAL(9, 4)""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_size(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a source table's files in bytes."""
    return Files(spark, data_dir).size(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table's Parquet files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source requires a directory unless the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_file_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return a fingerprint per table, hashed from the paths, sizes and modification times of its input files.

    Only file metadata is read.
    """
    listings = [
        df.sparkSession.read.format("binaryFile")
        .load([unquote(file) for file in files])
        .selectExpr(
            *aliased_exprs(
                name=literal(name), file="xxhash64(path, length, modificationTime)"
            )
        )
        for name, df in tables.items()
        if (files := df.inputFiles())
    ]
    fingerprints = (
        union_by_name(*listings)
        .groupBy("name")
        .agg(*aliased_columns(version="hex(bit_xor(file))"))
        .collect()
        if listings
        else []
    )
    return dict.fromkeys(tables, "") | dict(fingerprints)
