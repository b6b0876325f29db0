"""Predefined inventory cost queries. Queries that write tables use a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.costing import (
    certification,
    movements,
    opening,
    rollforward,
    valuation,
    year_end,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import new_scratch_path
from marginloom.plans import costs, fiscal_years
from marginloom.plans.books import Books
from marginloom.quality.stock_monitors import get_negative_stock_history
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse


def erp_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ERP's average cost history, cleaned to one row per item and month."""
    return Books(spark, data_dir).erp_history


def monthly_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, charges, sales, returns, adjustments and transfers per item and month, in euros."""
    return Books(spark, data_dir).movements.drop("last_created_at")


def item_movement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements behind each item's cost card, grouped by month, reason, type and currency."""
    return movements.movement_breakdown(Books(spark, data_dir).stock_entries)


def opening_stock_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening quantity and unit cost per item and year."""
    return rollforward.compute_opening_balances(Books(spark, data_dir).stock_ledger)


def wap_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store by year and return each item's monthly weighted average cost, split into purchase cost and charges."""
    return costs.store_cost_history(
        Books(spark, data_dir), Warehouse.temporary(spark)
    ).drop("opening_pure_value")


def fiscal_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and store each year sequentially, then return the opening and closing balances per item and year."""
    books = Books(spark, data_dir)
    return fiscal_years.cost_years_sequentially(
        books, Warehouse.temporary(spark), books.years
    )


def cost_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest valid cost, forward-filled to every month."""
    return Books(spark, data_dir).costs_as_of


def bom_leaf_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each kit's multi-level bill of materials into leaf components and quantities."""
    return Books(spark, data_dir).kit_leaves.filter("leaf IS NOT NULL").drop("leaves")


def certified_item_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store by month and return the certified monthly costs of stock items and complete kits."""
    return costs.store_certified_costs(
        Books(spark, data_dir), Warehouse.temporary(spark)
    )


def cost_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-months that fail cost certification, with the leaf component that caused the failure."""
    return Books(spark, data_dir).cost_exceptions


def erp_sourced_cost_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cost certification on the ERP's costs and return the outcome per item and month."""
    books = Books(spark, data_dir)
    books = books.using(source_costs=certification.erp_source_costs(books.erp_history))
    return certification.certification_outcomes(
        books.certified_costs, books.cost_exceptions
    )


def effective_item_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unit cost per item for stock valuation, selected by valuation method with fallbacks."""
    return Books(spark, data_dir).effective_costs


def repurchase_price_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's current repurchase price from its preferred supplier, in euros."""
    return Books(spark, data_dir).repurchase_prices


def inventory_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue the ERP's stock report at our costs and write it out with its suspicious prices and summary."""
    return costs.write_valuation_report(
        Books(spark, data_dir), new_scratch_path(spark, "stock-valuation")
    )


def inventory_valuation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock valuation totals by cost source, by valuation method and overall."""
    return valuation.summarize_valuation(Books(spark, data_dir).valued_stock)


def opening_remediation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose current-year opening stock has a missing or suspicious value, with a suggested cost."""
    return Books(spark, data_dir).remediation_candidates


def opening_stock_three_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening stock mismatches between the balances, the bin counts and the ERP's cost history."""
    books = Books(spark, data_dir)
    return opening.find_opening_stock_mismatches(
        books.item_master, books.erp_history, books.settings.years
    )


def opening_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with the largest difference between our January stock value and the ERP's."""
    return opening.compute_opening_drift(Books(spark, data_dir).cost_history)


def year_end_correction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the quantity and value changes from correcting last year's closing stock in the ERP."""
    books = Books(spark, data_dir)
    return year_end.preview_corrections(
        books.item_master,
        books.erp_history,
        books.stock_entries,
        books.settings.current_year - 1,
    )


def year_end_correction_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run last December's stock correction for each scope and return the rows that would change."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    year = books.settings.current_year - 1
    return union_by_name(
        *(
            costs.correct_year_end(books, warehouse, year, scope).changes
            for scope in year_end.SCOPES
        )
    )


def year_end_correction_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct last December, append the ERP's later months, then undo and report both states for each item."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    year, (history,) = books.settings.current_year - 1, books.share("erp_history")
    year_end_books = books.using(erp_history=history.filter(f"year <= {year}"))
    correction = costs.correct_year_end(year_end_books, warehouse, year, apply=True)
    corrected = costs.append_later_months(books, warehouse, year)
    return year_end.build_undo_report(
        correction.changes, corrected, costs.undo_year_end(warehouse, year), year
    )


def year_end_correction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negative stock in the stored history initially, after each year's correction and after each undo."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stages = [costs.store_erp_history(books, warehouse)]
    for year in books.years:
        costs.correct_year_end(
            books.using(erp_history=stages[0]), warehouse, year, apply=True
        )
        stages.append(warehouse.read(tables.ERP_HISTORY_CORRECTED))
    return year_end.summarize_history_stages(
        [*stages, *(costs.undo_year_end(warehouse, year) for year in books.years)]
    )


def corrected_stock_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of items that still have negative stock in any month after correcting all costed years."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    books = books.using(erp_history=costs.store_erp_history(books, warehouse))
    for year in books.years:
        costs.correct_year_end(books, warehouse, year, apply=True)
    return get_negative_stock_history(warehouse.read(tables.ERP_HISTORY_CORRECTED))
