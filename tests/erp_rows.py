"""Helpers for building small source tables. All names, codes and file contents in the tests are synthetic."""

from __future__ import annotations

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginloom import codes
from marginloom.sources.erp import SCHEMAS


def make_sale(
    sale_doc_id: int, doc_date: str = "2026-03-10", **columns: object
) -> dict:
    """Build a standard invoice row whose ``created_at`` defaults to the document date."""
    header = {
        "doc_type": codes.INVOICE,
        "customer": "C1",
        "project_code": "",
        "tax_journal": "VEN",
        "credit_group": "",
    }
    return {
        "sale_doc_id": sale_doc_id,
        "doc_date": doc_date,
        "created_at": doc_date,
        **header,
        **columns,
    }


def line(
    sale_doc_id: int,
    line_no: int,
    item: str | None,
    qty: object = 1,
    amount: object = 100,
    **columns: object,
) -> dict:
    return {
        "sale_doc_id": sale_doc_id,
        "line_no": line_no,
        "item": item,
        "qty": qty,
        "taxable_amount": amount,
        **columns,
    }


def order(
    order_id: int,
    order_no: str | None,
    order_date: str = "2026-03-01",
    **columns: object,
) -> dict:
    return {
        "order_id": order_id,
        "order_no": order_no,
        "order_date": order_date,
        "customer": "C1",
        **columns,
    }


def derived(
    origin_id: int, derived_id: int, derived_type: int, origin_type: int = 0
) -> dict:
    return {
        "origin_id": origin_id,
        "origin_type": origin_type,
        "derived_id": derived_id,
        "derived_type": derived_type,
    }


def make_stock_entry(
    entry_id: int,
    posting_date: str,
    movement_type: int,
    *lines: tuple,
    **columns: object,
) -> dict:
    """Build a stock entry from ``(item, qty, amount, order_id)`` line tuples; trailing fields are optional."""
    entry_lines = [
        dict(zip(("item", "qty", "amount", "order_id"), line_values))
        for line_values in lines
    ]
    header = {
        "posting_date": posting_date,
        "created_at": posting_date,
        "movement_type": movement_type,
    }
    return {
        "entry_id": entry_id,
        **header,
        "cancelled": False,
        "party": "C1",
        "entry_lines": entry_lines,
        **columns,
    }


def good(item: str, **columns: object) -> dict:
    return {"item": item, "is_good": True, **columns}


def kit(item: str, *components: tuple, **columns: object) -> dict:
    return good(
        item,
        components=[{"item": component, "qty": qty} for component, qty in components],
        **columns,
    )


def customer(party: str = "C1", **columns: object) -> dict:
    return {"party": party, "party_type": codes.CUSTOMER, **columns}


def rule(rule_id: int, kind: str, rate: object, **columns: object) -> dict:
    defaults = {
        "channel": "*",
        "area": "*",
        "item_type": "*",
        "recovery_pct": 0,
        "valid_from": "2020-01-01",
    }
    return {"rule_id": rule_id, "kind": kind, "rate": rate, **defaults, **columns}


def make_posting(
    journal_id: int, account: str, amount: object, accrual_date: str, **columns: object
) -> dict:
    dates = {"accrual_date": accrual_date, "posting_date": accrual_date}
    return {
        "journal_id": journal_id,
        "line_no": 1,
        "account": account,
        "side": 4980736,
        "amount": amount,
        **dates,
        **columns,
    }


def erp_cost(
    item: str, period_end: str, cost: object, closing_qty: object = 0, **columns: object
) -> dict:
    """Build a monthly ERP cost history row covering all depots."""
    return {
        "item": item,
        "depot": "",
        "period_end": period_end,
        "wap_cost": cost,
        "closing_qty": closing_qty,
    } | columns


def make_landed_file(
    file_id: int, kind: str, *lines: str, received_at: str = "2026-04-01"
) -> dict:
    return {
        "file_id": file_id,
        "kind": kind,
        "file_name": "file",
        "received_at": received_at,
        "body": "\n".join(lines),
    }


def make_carrier_bill(
    file_id: int, *records: str, received_at: str = "2026-04-01"
) -> dict:
    header = "Anno;Mese;Trasportatore;Destino;Tipo Spedizione;N. rif. Cliente;Totale"
    return make_landed_file(
        file_id, "carrier", header, *records, received_at=received_at
    )


def tariff_file(file_id: int, *records: str, received_at: str = "2026-01-01") -> dict:
    return make_landed_file(
        file_id,
        "tariff",
        "canale;area;peso_da_kg;peso_a_kg;costo_eur;valido_dal;note",
        *records,
        received_at=received_at,
    )


def write_sources(data_dir: Path, **rows: list[dict]) -> str:
    """Write every source table, empty unless rows are given, and return the directory path."""
    assert set(rows) <= set(SCHEMAS)
    for name in SCHEMAS:
        append_source_rows(data_dir, name, rows.get(name, []))
    return str(data_dir)


def append_source_rows(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [_coerce_to_type(row, pa.struct(schema)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column.

    Decimals are converted to floats and dates to strings.
    """
    records = [
        tuple(map(_decimal_to_float, row.values()))
        for row in rows.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]
    return [row[0] for row in records] if len(columns) == 1 else records


def _decimal_to_float(value: object) -> object:
    if isinstance(value, datetime.date):
        return value.strftime("%Y-%m-%d")
    return float(value) if isinstance(value, Decimal) else value


def _coerce_to_type(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            key: _coerce_to_type(field_value, data_type.field(key).type)
            for key, field_value in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_to_type(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.datetime.fromisoformat(value)
    return datetime.date.fromisoformat(value) if pa.types.is_date(data_type) else value
