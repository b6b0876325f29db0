"""Generate a copy of the source tables with synthetic data quality issues for tests."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marginloom.sources.erp import SCHEMAS

# Key columns and columns that the ERP always populates.
PROTECTED_COLUMNS = {
    "sale_docs": {"sale_doc_id", "doc_type", "doc_date", "created_at"},
    "sale_doc_details": {"sale_doc_id", "line_no"},
    "sale_orders": {"order_id", "order_date"},
    "stock_entries": {"entry_id", "posting_date", "cancelled", "created_at"},
    "purchase_docs": {"purchase_doc_id", "doc_type", "doc_date"},
    "ledger_lines": {
        "journal_id",
        "line_no",
        "account",
        "side",
        "posting_date",
        "accrual_date",
    },
    "item_master": {"item"},
    "erp_wap": {"item", "depot", "period_end"},
    "parties": {"party", "party_type"},
    "sale_doc_shipping": {"sale_doc_id"},
    "standard_costs": {"item", "quarter_end"},
}
CORRUPTION_RATE = 0.015


def write_corrupted_copy(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables, randomly nulling, blanking, padding and negating values and adding spurious cross-references."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in PROTECTED_COLUMNS:
            rows = [
                {
                    key: (
                        value
                        if key in PROTECTED_COLUMNS[name]
                        else _corrupt_value(value, rng)
                    )
                    for key, value in row.items()
                }
                for row in rows
            ]
        if name == "cross_references":
            rows += rng.sample(rows, len(rows) // 20)
            for index in rng.sample(range(20, len(rows)), len(rows) // 10):
                rows.append(
                    {
                        **rows[index],
                        "origin_id": rows[index - rng.randint(1, 20)]["origin_id"],
                    }
                )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < CORRUPTION_RATE:
        return None
    if isinstance(value, dict):
        return {key: _corrupt_value(field, rng) for key, field in value.items()}
    if isinstance(value, list):
        return [_corrupt_value(element, rng) for element in value]
    if isinstance(value, str) and rng.random() < CORRUPTION_RATE:
        return rng.choice(["", "  ", f" {value} ", value.lower()])
    if isinstance(value, Decimal) and rng.random() < CORRUPTION_RATE:
        return rng.choice([-value, value * 0])
    return value
