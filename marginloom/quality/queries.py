"""Predefined data quality queries for costs and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.plans.books import Books
from marginloom.quality import cards, flags, sales_monitors, stock_monitors, trends


def movement_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-months with an unconverted foreign-currency purchase or a movement with an unknown reason code."""
    return flags.find_movement_anomalies(Books(spark, data_dir).stock_entries)


def cost_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's monthly cost rating (green, yellow or red) and the flags that triggered it."""
    return Books(spark, data_dir).cost_ratings.drop("closing_qty", "closing_value")


def cost_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly scorecard: items per quality level and the share of stock value with a green or accepted cost."""
    books = Books(spark, data_dir)
    return flags.build_scorecard(books.cost_ratings, books.certifications)


def cost_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's red and yellow items with their certification state, red first."""
    books = Books(spark, data_dir)
    return flags.build_review_queue(books.cost_ratings, books.certifications)


def erp_cost_trend(
    spark: SparkSession, data_dir: str, months: int = 6, only_in_stock: bool = False
) -> DataFrame:
    """Return the top 600 items by relative change in ERP cost over a lookback of ``months``."""
    return trends.compute_erp_cost_trend(
        Books(spark, data_dir).erp_history, months, only_in_stock
    )


def own_cost_trend(
    spark: SparkSession, data_dir: str, months: int = 3, threshold: float = 10
) -> DataFrame:
    """Return each year's top 600 items by change in recomputed cost, ignoring changes below ``threshold`` percent."""
    return trends.compute_own_cost_trend(
        Books(spark, data_dir).cost_history, months, threshold
    )


def sold_without_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goods sold without a cost, with a diagnosis of the cause."""
    books = Books(spark, data_dir)
    return sales_monitors.find_goods_without_cost(
        books.costed_lines, books.costs_as_of, books.cost_exceptions
    )


def stale_cost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold items whose cost was carried forward from an earlier month."""
    return sales_monitors.find_stale_cost_sales(
        *Books(spark, data_dir).gather("sales_lines", "certified_costs")
    )


def leaf_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leaf components without a valid cost by the number of sold kits, then total kits, that they block."""
    return sales_monitors.rank_blocking_leaves(
        *Books(spark, data_dir).gather("cost_exceptions", "sales_lines")
    )


def kit_component_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost status of each direct component of kits without a cost."""
    books = Books(spark, data_dir)
    return cards.diagnose_kits(
        books.kit_components, books.certified_costs, *books.share("cost_exceptions")
    )


def kits_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kits with stock on hand. Only their components should be stocked."""
    books = Books(spark, data_dir)
    return stock_monitors.find_stocked_kits(books.kit_components, books.cost_history)


def item_cost_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cost breakdown card for each item and year."""
    books = Books(spark, data_dir)
    books.share("cost_history", "costs_as_of", "kit_leaves", "repurchase_prices")
    return cards.build_cost_cards(
        books.item_master,
        books.effective_costs,
        books.repurchase_prices,
        books.cost_ratings,
        books.costs_as_of,
        books.kit_components,
        books.certified_costs,
        books.settings.years,
    )


def material_cost_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recomputed, ERP and legacy material costs per item and month."""
    books = Books(spark, data_dir)
    return sales_monitors.compare_material_costs(books.costed_lines, books.erp_history)


def negative_stock_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly history of items whose ERP stock was ever negative."""
    return stock_monitors.get_negative_stock_history(Books(spark, data_dir).erp_history)


def negative_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and item-months with negative ERP stock per year."""
    return stock_monitors.count_negative_stock_by_year(
        Books(spark, data_dir).erp_history
    )


def fulfilment_transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shipments to the marketplace's warehouse with the receipts recorded there."""
    books = Books(spark, data_dir)
    return stock_monitors.reconcile_transfers(books.stock_entries, books.cost_history)
