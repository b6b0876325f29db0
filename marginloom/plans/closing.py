"""Month-end close as a single job, from cost preparation to margins."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from marginloom.functions.amounts import total
from marginloom.functions.periods import PERIOD, Month
from marginloom.functions.sql import is_in
from marginloom.margins.assembly import MARGIN_COLUMNS
from marginloom.margins.registry import get_active_components
from marginloom.plans import costs, links, margins
from marginloom.plans.books import Books
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CloseResult:
    """The result of a close: executed steps, stored line count, and ``get_month_status`` rows for its months."""

    steps: Sequence[str]
    line_count: int
    status: DataFrame


def close_month(
    books: Books, warehouse: Warehouse, year: int, month: int
) -> CloseResult:
    """Run ``close_months`` for a single month."""
    return close_months(books, warehouse, [Month(year, month)])


def close_months(
    books: Books,
    warehouse: Warehouse,
    months: Sequence[Month],
    run_at: datetime.datetime | None = None,
) -> CloseResult:
    """Rerun cost preparation, link new orders, and store sales lines, components and margins for the given months.

    Costs are certified from the stored cost history without modifying it, and other months are unaffected. All writes
    commit atomically: if the job is interrupted or a component fails, the previous state is kept and a retry is safe.
    """
    books = books.using(months=months)
    with warehouse.transaction():
        prepare = partial(costs.prepare_costs, books, warehouse, months, run_at)
        _, bridge = run_in_parallel(
            books.spark,
            [prepare, partial(links.refresh_order_bridge, books, warehouse)],
        )
        refreshed = books.using(
            certified_costs=warehouse.read(tables.CERTIFIED_COSTS, months),
            order_bridge=bridge,
        )
        margins.run_margins(refreshed, warehouse).checked()

    pricing_steps = [
        f"price {code}"
        for code in get_active_components(
            margins.load_registry(warehouse, books.registry)
        )
    ]
    steps = [
        "prepare costs",
        "link orders",
        "load sales",
        *pricing_steps,
        "assemble margins",
    ]
    status = get_month_status(warehouse).filter(
        is_in(PERIOD, [month.period for month in months])
    )
    (line_count,) = status.selectExpr(total("line_count")).first()
    log.info("closed with %d lines after these steps: %s", line_count, ", ".join(steps))
    return CloseResult(steps, line_count, status)


def get_month_status(warehouse: Warehouse) -> DataFrame:
    """Return the stored control totals for each month that has both prepared costs and margins."""
    totals = warehouse.read(tables.MARGIN_CONTROL).selectExpr(
        *Month._fields, "line_count", "revenue", *MARGIN_COLUMNS
    )
    return totals.join(warehouse.read(tables.COST_CONTROL), list(Month._fields))
