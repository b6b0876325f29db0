"""Command-line interface: ``python -m marginloom --data SOURCES --warehouse RESULTS <command>``."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from decimal import Decimal
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marginloom.catalog import discover_queries
from marginloom.codes import WILDCARD
from marginloom.costing.year_end import SCOPES
from marginloom.functions.periods import Month, Span
from marginloom.functions.sql import literal_table
from marginloom.margins.cases import compute_case_margins
from marginloom.plans import (
    closing,
    costs,
    fiscal_years,
    layout,
    links,
    loads,
    margins,
    reports,
    reruns,
    reviews,
    upkeep,
)
from marginloom.plans.books import Books
from marginloom.plans.stored import (
    get_last_loaded_month,
    with_prepared_costs,
    with_stored_tables,
)
from marginloom.quality import stock_monitors, trends
from marginloom.reporting.documents import filter_items_by_text
from marginloom.reporting.statement import DIMENSIONS
from marginloom.session import build_session
from marginloom.settings import SETTING_PREFIX, Settings
from marginloom.sources.carrier_files import CarrierFiles, preview_files
from marginloom.sources.landed import read_files
from marginloom.sources.split_files import read_file_splits
from marginloom.storage import tables
from marginloom.storage.exports import FORMATS, export
from marginloom.storage.warehouse import Warehouse, WriteConflict
from marginloom.streaming.feeds import FEEDS

log = logging.getLogger(__name__)


@dataclass
class Context:
    """The Spark session, parsed arguments and data sources available to a command."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def books(self) -> Books:
        if not self.args.data:
            raise ValueError("this command needs --data")
        return Books(self.spark, self.args.data)

    @cached_property
    def warehouse(self) -> Warehouse:
        if not self.args.warehouse:
            raise ValueError("this command needs --warehouse")
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def stored_books(self) -> Books:
        """``Books`` for reporting, backed by the stored tables if a warehouse is set, otherwise by the sources."""
        if not self.args.warehouse:
            return self.books
        return with_stored_tables(self.books, self.warehouse, tables.LINE_MARGINS)

    @property
    def costed_books(self) -> Books:
        """Like ``stored_books``, for reports that also need certified costs."""
        return (
            with_prepared_costs(self.stored_books, self.warehouse)
            if self.args.warehouse
            else self.books
        )

    @property
    def linked_books(self) -> Books:
        """Like ``stored_books``, for reconciling the period from the stored costs, links and match states."""
        books = self.stored_books.using(months=self.period.months)
        return self.with_links(
            with_prepared_costs(books, self.warehouse) if self.args.warehouse else books
        )

    def with_links(self, books: Books) -> Books:
        return (
            links.with_stored_links(books, self.warehouse, [self.period.year])
            if self.args.warehouse
            else books
        )

    @property
    def period(self) -> Span:
        year, last_month = self.args.period_end
        default_last_month = (
            get_last_loaded_month(self.warehouse, year) if self.args.warehouse else 12
        )
        return Span(year, self.args.first_month, last_month or default_last_month)

    @property
    def months(self) -> list[Month] | None:
        return [self.args.month] if self.args.month else None

    def files(self, kind: str) -> DataFrame:
        """Read the files given by ``--files``, falling back to the ``landed_files`` table."""
        return (
            read_files(self.spark, self.args.files, kind)
            if self.args.files
            else self.books.landed_files
        )

    def carrier_files(self) -> CarrierFiles:
        """Like ``files``, but read carrier bills in splits, since one file can be too large for a single task."""
        return (
            read_file_splits(self.spark, self.args.files)
            if self.args.files
            else self.books.landed_files
        )


Command = Callable[[Context], DataFrame | None]
Option = tuple[str, dict]
COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(function: Command) -> Command:
        COMMANDS[function.__name__.replace("_", "-")] = (function, options)
        return function

    return register


def option(name: str, **kwargs: object) -> Option:
    return name, kwargs


def year_month(text: str) -> Month:
    parsed = datetime.datetime.strptime(text, "%Y-%m")
    return Month(parsed.year, parsed.month)


def year_or_month(text: str) -> tuple[int, int | None]:
    return (int(text), None) if text.isdigit() else year_month(text)


def number(text: str) -> Decimal:
    return Decimal(str(float(text)))


YEAR_ARG = option("year", type=int)
MONTH_ARG = option("month", type=year_month, help="YYYY-MM")
FROM_YEAR_ARG = option(
    "--from-year",
    type=int,
    default=0,
    help="leave the years before this one as they are",
)
OPTIONAL_MONTH_ARG = option("month", type=year_month, nargs="?", help="YYYY-MM")
MONTH_NUMBER_ARG = option("--month", type=int, choices=range(1, 13), metavar="1..12")
PERIOD_END_ARG = option(
    "period_end",
    type=year_or_month,
    help="YYYY-MM, or YYYY for that year's last loaded month",
)
FIRST_MONTH_ARG = option(
    "--first-month", type=int, choices=range(1, 13), metavar="1..12", default=1
)
ORDERLESS_ARG = option(
    "--orderless",
    action="store_true",
    help="also bridge the shipments without an order number",
)
DIMENSION_ARG = option("--by", choices=DIMENSIONS, default="channel")
VALID_FROM_ARG = option(
    "--valid-from", type=datetime.date.fromisoformat, help="by default 1 January"
)
FILES_ARG = option(
    "--files", help="a path or glob pattern; by default the landed_files table"
)


@command(
    FILES_ARG,
    option("--carrier"),
    option("--destination"),
    option("--year", type=int),
    MONTH_NUMBER_ARG,
)
def load_carrier_bills(run: Context) -> DataFrame:
    """Load carrier bills and show a summary per carrier."""
    filters = run.args.carrier, run.args.destination, run.args.year, run.args.month
    return loads.summarize_bills(
        loads.load_carrier_bills(run.warehouse, run.carrier_files(), *filters).rows
    )


@command(FILES_ARG)
def preview_carrier_bills(run: Context) -> DataFrame:
    """Preview the contents and validation result of each carrier file without loading it."""
    return preview_files(run.carrier_files())


@command(MONTH_ARG, option("--carrier"), option("--destination"))
def remove_carrier_bill(run: Context) -> None:
    """Remove one stored carrier bill."""
    loads.remove_carrier_bill(
        run.warehouse, *run.args.month, run.args.carrier, run.args.destination
    )


@command(FILES_ARG, option("--dry-run", action="store_true"))
def load_tariff(run: Context) -> DataFrame:
    """Validate and load tariff files, and show any validation errors."""
    return loads.load_tariff(
        run.warehouse, run.files("tariff"), run.args.dry_run
    ).problems


@command(FILES_ARG)
def load_fx_rates(run: Context) -> DataFrame:
    """Load exchange-rate files, and show the unreadable ones."""
    return loads.load_fx_rates(run.warehouse, run.files("fx")).problems


@command(
    option("year", type=int, nargs="?"),
    option("--last-month", type=int, choices=range(1, 13), metavar="1..12", default=12),
)
def cost_history(run: Context) -> None:
    """Recompute the weighted average costs for one year or all years."""
    costs.store_cost_history(
        run.books, run.warehouse, run.args.year, run.args.last_month
    )


@command(
    YEAR_ARG,
    option("item"),
    *(option(f"--{flag}", type=number) for flag in ("qty", "pure-cost", "charge-cost")),
)
def set_override(run: Context) -> None:
    """Override an item's opening balance for a year, or remove the override if no values are given."""
    values = run.args.qty, run.args.pure_cost, run.args.charge_cost
    fiscal_years.set_override(
        run.books, run.warehouse, run.args.item, run.args.year, *values
    )


@command(option("years", type=int, nargs="+"))
def cost_years(run: Context) -> DataFrame:
    """Compute costs for the given fiscal years sequentially, and show each item's opening and closing balances."""
    return fiscal_years.cost_years_sequentially(
        run.books, run.warehouse, run.args.years
    ).orderBy("item", "year")


@command(MONTH_ARG)
def close_month(run: Context) -> DataFrame:
    """Recompute a month's costs and store its margins atomically."""
    return closing.close_month(run.books, run.warehouse, *run.args.month).status


@command()
def stale(run: Context) -> DataFrame | None:
    """List the stored partitions whose inputs have changed."""
    return _partitions_to_df(
        run.spark, upkeep.find_stale_partitions(run.books, run.warehouse)
    )


@command(option("what", choices=["sales", "masters", "costs"]), FROM_YEAR_ARG)
def pending(run: Context) -> DataFrame:
    """Show which documents, customers and items, or costs would change if the stale partitions were refreshed."""
    preview_fns = {
        "sales": upkeep.pending_sales,
        "masters": upkeep.pending_masters,
        "costs": upkeep.pending_costs,
    }
    return preview_fns[run.args.what](run.books, run.warehouse, run.args.from_year)


@command(FROM_YEAR_ARG)
def bring_up_to_date(run: Context) -> DataFrame | None:
    """Refresh the stale partitions and their downstream results, and list what was refreshed."""
    return _partitions_to_df(
        run.spark,
        upkeep.refresh_stale_partitions(run.books, run.warehouse, run.args.from_year),
    )


@command(
    option(
        "buckets",
        type=int,
        nargs="?",
        help="0 for none; by default what suits the size of the sources",
    )
)
def rebucket(run: Context) -> None:
    """Rewrite the stored lines, components and margins as bucketed tables to avoid a shuffle when repricing."""
    log.info(
        "the line facts now lie in %d buckets",
        layout.rebucket(run.books, run.warehouse, run.args.buckets),
    )


@command(OPTIONAL_MONTH_ARG)
def prepare_costs(run: Context) -> DataFrame:
    """Certify the costs of a month, by default the previous one."""
    return costs.prepare_costs(run.books, run.warehouse, run.months).orderBy(
        "year", "month"
    )


@command(OPTIONAL_MONTH_ARG)
def run_margins(run: Context) -> DataFrame:
    """Store the sales lines, components and margins for one month or all months."""
    return (
        margins.run_margins(run.books.using(months=run.months), run.warehouse)
        .checked()
        .orderBy("year", "month")
    )


@command(
    option("year", type=int, nargs="?"),
    option("--afresh", action="store_true", help="ignore the watermarks"),
)
def link_documents(run: Context) -> None:
    """Incrementally refresh the stored document links for one year, or rebuild them for all years."""
    link_fn = (
        links.store_all_links
        if run.args.afresh or run.args.year is None
        else links.refresh_all_links
    )
    link_fn(with_stored_tables(run.books, run.warehouse), run.warehouse, run.args.year)


@command(FILES_ARG, option("--accept-suggestions", action="store_true"))
def apply_requests(run: Context) -> None:
    """Apply accountants' requests to the stored overrides, rules, matches and month states."""
    reviews.apply_requests(
        run.books, run.warehouse, run.files("requests"), run.args.accept_suggestions
    )


@command(option("code"), option("state", choices=("on", "off")))
def switch_component(run: Context) -> DataFrame:
    """Enable or disable a cost component, and update the stored margins."""
    control_totals = reruns.set_component_active(
        run.books, run.warehouse, run.args.code, active=run.args.state == "on"
    )
    return control_totals.orderBy("year", "month")


@command(
    option("code"),
    option("method"),
    option("--first-month", type=year_month, help="YYYY-MM; by default all"),
)
def choose_method(run: Context) -> DataFrame:
    """Set a component's pricing method, such as largest_remainder for TRASPORTO, and update the stored margins."""
    control_totals = reruns.choose_method(
        run.books, run.warehouse, run.args.code, run.args.method, run.args.first_month
    )
    return control_totals.orderBy("year", "month")


@command(
    option("valid_from", type=datetime.date.fromisoformat),
    option("band", type=number, nargs=2, help="from and to, in kilograms"),
    option("cost", type=number, nargs="?", help="leave out to remove the rule"),
    option("--channel", default=WILDCARD),
    option("--area", default=WILDCARD),
)
def set_tariff_rule(run: Context) -> None:
    """Upsert or delete one stored tariff rule."""
    args = run.args
    reviews.set_tariff_rule(
        run.books,
        run.warehouse,
        args.valid_from,
        tuple(args.band),
        args.cost,
        args.channel,
        args.area,
    )


@command(YEAR_ARG)
def recost(run: Context) -> DataFrame:
    """Recompute a year's costs and propagate them to its stored margins."""
    return reruns.recost_year(run.books, run.warehouse, run.args.year).orderBy(
        "year", "month"
    )


@command(FILES_ARG)
def reprocess_transport(run: Context) -> DataFrame:
    """Load new carrier bills and recompute transport costs for every stored month."""
    return reruns.reprocess_transport(
        run.books, run.warehouse, run.carrier_files()
    ).orderBy("year", "month")


@command(OPTIONAL_MONTH_ARG)
def reprice_commissions(run: Context) -> DataFrame:
    """Store the edited commission rules and apply them to one month or all months."""
    return reruns.reprice_commissions(run.books, run.warehouse, run.months).orderBy(
        "year", "month"
    )


@command()
def reload_late_documents(run: Context) -> DataFrame:
    """Reload the months with late-arriving documents and recompute their margins."""
    months = reruns.reload_late_months(run.books, run.warehouse)
    return reruns.recompute_components(run.books, run.warehouse, months=months).orderBy(
        "year", "month"
    )


@command(
    YEAR_ARG,
    option("--scope", choices=list(SCOPES), default="ALL"),
    option("--apply", action="store_true"),
)
def correct_year_end(run: Context) -> DataFrame:
    """Correct the ERP's December stock to match the books; a dry run unless --apply is given."""
    correction = costs.correct_year_end(
        run.books, run.warehouse, run.args.year, run.args.scope, run.args.apply
    )
    log.info("%s: %s", "applied" if run.args.apply else "dry run", correction.counts())
    return correction.changes


@command(YEAR_ARG)
def extend_corrected_history(run: Context) -> None:
    """Append the ERP months that follow a corrected year to the corrected history."""
    costs.append_later_months(run.books, run.warehouse, run.args.year)


@command(YEAR_ARG)
def undo_year_end(run: Context) -> None:
    """Roll back a December correction, keeping the months appended since."""
    costs.undo_year_end(run.warehouse, run.args.year)


@command(
    option(
        "--watchlist",
        action="store_true",
        help="show the items that are still negative instead",
    )
)
def negative_stock(run: Context) -> DataFrame:
    """Count each year's negative stock without the stored corrections (stage 0) and with them (stage 1)."""
    if run.args.watchlist:
        history = run.warehouse.read(tables.ERP_HISTORY_CORRECTED)
        return stock_monitors.get_negative_stock_history(history).orderBy(
            "item", "year", "month"
        )
    return costs.summarize_correction_effect(run.warehouse).orderBy("year", "stage")


@command(OPTIONAL_MONTH_ARG)
def extract_sales(run: Context) -> None:
    """Store the BI sales fact table for one month or all months."""
    reports.store_sales_extract(run.books.using(months=run.months), run.warehouse)


@command(
    option("feed", choices=list(FEEDS)),
    option("--every", help='keep running, for example every "5 minutes"'),
)
def follow(run: Context) -> None:
    """Process the source files that have arrived since a feed last ran."""
    FEEDS[run.args.feed].start(
        run.warehouse, run.books.data_dir, every=run.args.every
    ).awaitTermination()


@command(YEAR_ARG, option("folder"), VALID_FROM_ARG)
def propose_tariff(run: Context) -> DataFrame:
    """Derive a tariff from a year's carrier bills and write it to a file."""
    return reports.propose_tariff(
        run.stored_books, run.args.folder, run.args.year, run.args.valid_from
    )


@command(
    YEAR_ARG, option("folder", help="a new folder for the tariff file"), VALID_FROM_ARG
)
def refresh_tariff(run: Context) -> DataFrame:
    """Derive a tariff from a year's carrier bills, load it, and reprice transport from its effective date."""
    control_totals = reruns.refresh_tariff(
        run.books, run.warehouse, run.args.folder, run.args.year, run.args.valid_from
    )
    return control_totals.orderBy("year", "month")


@command(option("folder"))
def value_stock(run: Context) -> None:
    """Write the stock valuation report at recomputed costs: detail, suspicious prices and summary."""
    costs.write_valuation_report(run.stored_books, run.args.folder)


@command(YEAR_ARG, MONTH_NUMBER_ARG, DIMENSION_ARG)
def statement(run: Context) -> DataFrame:
    """Show the income statement by a dimension."""
    return reports.build_income_statement(
        run.stored_books, run.args.year, run.args.month, run.args.by
    )


@command(YEAR_ARG, MONTH_NUMBER_ARG, DIMENSION_ARG, option("--member"))
def customers(run: Context) -> DataFrame:
    """Drill down from the members of a dimension to their customers."""
    return reports.build_customer_drilldown(
        run.stored_books, run.args.year, run.args.month, run.args.by, run.args.member
    )


@command(
    PERIOD_END_ARG,
    FIRST_MONTH_ARG,
    ORDERLESS_ARG,
    option("--term", help="show what this term is made of"),
)
def bridge(run: Context) -> DataFrame:
    """Show the bridge from the cost of goods sold to the general ledger."""
    if run.args.term:
        detail = reports.build_cogs_bridge_detail(
            run.linked_books, [run.period], run.args.term, run.args.orderless
        )
        return detail.orderBy("position")
    return reports.cogs_bridge(run.linked_books, run.period, run.args.orderless)


@command(PERIOD_END_ARG, FIRST_MONTH_ARG, ORDERLESS_ARG)
def link_and_reconcile(run: Context) -> DataFrame:
    """Link a year's documents, store the match decisions, and show the bridge built from the stored results."""
    reruns.relink_year(run.books, run.warehouse, run.period.year)
    return reports.cogs_bridge(run.linked_books, run.period, run.args.orderless)


@command(PERIOD_END_ARG, FIRST_MONTH_ARG, ORDERLESS_ARG)
def reconcile_period(run: Context) -> DataFrame:
    """Show a period's tie-out, bridge, and totals of purchases and packaging."""
    return reports.reconcile_periods(run.linked_books, [run.period], run.args.orderless)


@command(
    option("what", choices=("purchases", "packaging")),
    PERIOD_END_ARG,
    FIRST_MONTH_ARG,
    option("--supplier", help="show its documents"),
)
def reconcile(run: Context) -> DataFrame:
    """Reconcile a period's booked amounts against goods receipts, by supplier."""
    report_fn = (
        reports.purchase_reconciliation
        if run.args.what == "purchases"
        else reports.packaging_reconciliation
    )
    return report_fn(run.with_links(run.stored_books), run.period, run.args.supplier)


@command(
    option("--months", type=int, choices=trends.ERP_LOOKBACK_MONTHS, default=6),
    option("--in-stock", action="store_true"),
)
def erp_trend(run: Context) -> DataFrame:
    """Show the items with the largest change in ERP cost."""
    return trends.compute_erp_cost_trend(
        run.books.erp_history, run.args.months, run.args.in_stock
    )


@command(
    option("--months", type=int, choices=trends.OWN_LOOKBACK_MONTHS, default=3),
    option("--threshold", type=float, default=10),
)
def own_trend(run: Context) -> DataFrame:
    """Show the items with the largest change in recomputed cost."""
    return trends.compute_own_cost_trend(
        run.stored_books.cost_history, run.args.months, run.args.threshold
    )


@command(option("text"))
def find_documents(run: Context) -> DataFrame:
    """Find sales documents by number, customer name or id."""
    return reports.search_documents(run.costed_books, run.args.text).orderBy(
        "year", "month", "position"
    )


@command(option("text"))
def find_items(run: Context) -> DataFrame:
    """Find items by code or description."""
    return filter_items_by_text(run.books.item_master, run.args.text)


@command(option("path"))
def try_case(run: Context) -> DataFrame:
    """Compute the margins of a worked example in a JSON file."""
    return compute_case_margins(run.spark, run.args.path).orderBy("line_no")


@command(option("name", choices=sorted(tables.TABLES_BY_NAME), metavar="NAME"))
def table(run: Context) -> DataFrame:
    """Show a stored table."""
    return run.warehouse.read(tables.TABLES_BY_NAME[run.args.name])


@command(option("name", choices=sorted(discover_queries()), metavar="NAME"))
def query(run: Context) -> DataFrame:
    """Run a predefined query on the source tables."""
    return discover_queries()[run.args.name](run.spark, run.books.data_dir)


def _partitions_to_df(
    spark: SparkSession, partitions: Sequence[upkeep.Stale]
) -> DataFrame | None:
    if not partitions:
        log.info("every stored result is up to date")
        return None
    rows = [
        (name, " ".join(map(str, partition)), ", ".join(changes))
        for name, partition, changes in partitions
    ]
    return literal_table(spark, ["result", "part", "changed_inputs"], rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="marginloom",
        description="Margins, inventory cost and reconciliation on Spark.",
    )
    parser.add_argument("--data", help="the folder of the source tables")
    parser.add_argument("--warehouse", help="the folder of the stored results")
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    for field in fields(Settings):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=int,
            help=f"{field.default} unless the session sets it",
        )
    parser.add_argument("--where", default="true", help="a SQL condition on the result")
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--out", help="a new folder to write the whole result to, instead of showing it"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format for --out"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (function, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    spark = build_session(
        args.master,
        {
            SETTING_PREFIX + name: str(value)
            for name, value in overrides.items()
            if value
        },
    )
    try:
        result = args.function(Context(spark, args))
        if result is not None and args.out:
            export(result.filter(args.where), args.out, args.format)
        elif result is not None:
            result.filter(args.where).show(args.rows, truncate=False)
    except (ValueError, AnalysisException, WriteConflict) as error:
        log.error("%s", error)
        return 2
    return 0
