"""Dataset definitions and the dependencies between them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property, partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marginloom.costing import certification, movements, opening, rollforward, valuation
from marginloom.costing.erp_history import deduplicate_erp_history
from marginloom.functions.periods import Month, date_in_months
from marginloom.links import proposals, substitutions
from marginloom.links import purchases as purchase_links
from marginloom.links import sales as sales_links
from marginloom.margins import assembly, components, legacy_split, pricing
from marginloom.margins.registry import (
    COMPONENTS,
    Component,
    group_by_pricer,
    get_active_components,
)
from marginloom.operators.blocks import expand_to_blocks
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import BLOCK_KEY, hint_merge_if_large, with_line_block
from marginloom.operators.skipping import covers_most_keys, semi_join_with_pruning
from marginloom.plans.datasets import Datasets, dataset
from marginloom.quality import flags
from marginloom.reconciliation import flows, ledger, packaging
from marginloom.reporting import extract, statement
from marginloom.review import matches, rules, sign_off
from marginloom.sales import lines
from marginloom.session import run_in_parallel
from marginloom.settings import Settings
from marginloom.sources import (
    carrier_files,
    erp,
    fx_files,
    masters,
    printouts,
    requests,
    tariff_files,
)
from marginloom.transport import checks as transport_checks
from marginloom.transport import costs as transport


def _source_property(name: str) -> property:
    return property(
        lambda books: books.resolve(
            name, partial(erp.read_table, books.spark, books.data_dir, name)
        )
    )


class CostedYears(NamedTuple):
    """Years that are already costed, and their cost history."""

    years: Collection[int]
    history: DataFrame


class Books(Datasets):
    """All management accounting datasets, built lazily from the source tables in one directory.

    Args:
        spark: The Spark session.
        data_dir: The directory containing ``<table>.parquet`` for each source table.
        settings: The accounting calendar. Defaults to the session's settings.
        registry: The cost components.
        months: If set, restricts sales extraction and cost certification to these months.
        last_year: The last year of stock to cost. Defaults to the current year, or the last month's year if later.
        costed: Years to read from a stored cost history. All other years roll forward from the previous year.
        buckets: The current or planned bucket count of the stored sales lines, or 0 for no bucketing.
        given: DataFrames that override datasets by name, such as stored tables or what-if inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None = None,
        registry: Sequence[Component] = COMPONENTS,
        months: Sequence[Month] | None = None,
        last_year: int | None = None,
        costed: CostedYears | None = None,
        buckets: int = 0,
        **given: DataFrame,
    ) -> None:
        self.data_dir = data_dir
        self.settings = settings or Settings.of_session(spark)
        self.registry = registry
        self.months = months
        self.cost_months = months or self.settings.months
        self.last_year = last_year
        self.costed = costed
        self.buckets = buckets
        self.given = given
        end_year = last_year or max(
            self.settings.current_year, max(self.cost_months).year
        )
        self.years = range(self.settings.first_year, end_year + 1)
        all_costed = costed is not None and set(self.years) <= set(costed.years)
        super().__init__(
            spark, {"cost_history": costed.history, **given} if all_costed else given
        )

    def using(self, **overrides: object) -> Books:
        """Return a copy with arguments or datasets overridden. It re-lists source files and rebuilds its datasets."""
        arg_names = "settings", "registry", "months", "last_year", "costed", "buckets"
        arguments = {name: getattr(self, name) for name in arg_names}
        return Books(self.spark, self.data_dir, **(arguments | self.given | overrides))

    def has_costs_of(self, year: int) -> bool:
        """Return whether the stored or computed cost history covers the year."""
        return year in self.years or (
            self.costed is not None and year in self.costed.years
        )

    # Source tables.

    sale_docs = _source_property("sale_docs")
    sale_doc_details = _source_property("sale_doc_details")
    sale_orders = _source_property("sale_orders")
    cross_references = _source_property("cross_references")
    stock_entries = _source_property("stock_entries")
    purchase_docs = _source_property("purchase_docs")
    ledger_lines = _source_property("ledger_lines")
    item_master = _source_property("item_master")
    erp_wap = _source_property("erp_wap")
    parties = _source_property("parties")
    rate_rules = _source_property("rate_rules")
    landed_files = _source_property("landed_files")
    sale_doc_shipping = _source_property("sale_doc_shipping")
    provinces = _source_property("provinces")
    standard_costs = _source_property("standard_costs")
    item_type_rates = _source_property("item_type_rates")

    # Master data and parsed files.

    @dataset
    def customers(self) -> DataFrame:
        return masters.customers(self.parties)

    @dataset
    def kit_components(self) -> DataFrame:
        return masters.kit_components(self.item_master)

    @dataset
    def commission_rules(self) -> DataFrame:
        return rules.get_initial_commission_rules(self.rate_rules)

    @dataset
    def opening_overrides(self) -> DataFrame:
        return rollforward.extract_overrides(
            self.item_master, self.settings.override_year
        )

    @dataset
    def account_map(self) -> DataFrame:
        return ledger.build_default_account_map(self.spark)

    @dataset
    def carrier_shipments(self) -> DataFrame:
        return carrier_files.get_current_shipments(self.landed_files)

    @dataset
    def tariff(self) -> DataFrame:
        return tariff_files.get_current_rules(self.landed_files)

    @dataset
    def fx_quotes(self) -> DataFrame:
        return fx_files.get_latest_quotes(fx_files.parse_quotes(self.landed_files))

    @dataset
    def review_requests(self) -> DataFrame:
        return requests.deduplicate_requests(requests.parse_requests(self.landed_files))

    @dataset
    def certifications(self) -> DataFrame:
        return sign_off.certifications(self.review_requests)

    # Inventory cost.

    @dataset
    def erp_history(self) -> DataFrame:
        return deduplicate_erp_history(self.erp_wap)

    @dataset
    def movements(self) -> DataFrame:
        return movements.monthly_movements(self.stock_entries)

    @dataset
    def stock_ledger(self) -> DataFrame:
        return self.cost_years(self.years)

    def cost_years(
        self, years: Sequence[int], prior_history: DataFrame | None = None
    ) -> DataFrame:
        """Build the stock ledger for consecutive years, rolling forward from ``prior_history`` if provided."""
        inputs = (
            self.item_master,
            self.movements,
            self.erp_history,
            self.opening_overrides,
        )
        return rollforward.stock_ledger(*inputs, years, prior_history)

    @dataset
    def cost_history(self) -> DataFrame:
        if self.costed is None:
            return rollforward.cost_history(self.stock_ledger)
        years, history = self.costed
        gaps = [
            list(group)
            for is_costed, group in groupby(self.years, lambda year: year in years)
            if not is_costed
        ]
        return union_by_name(
            history,
            *(rollforward.cost_history(self.cost_years(gap, history)) for gap in gaps),
        )

    @dataset
    def source_costs(self) -> DataFrame:
        return certification.recomputed_source_costs(self.cost_history)

    @dataset
    def costs_as_of(self) -> DataFrame:
        return certification.costs_as_of(self.source_costs, self.cost_months)

    @dataset
    def kit_leaves(self) -> DataFrame:
        return certification.kit_leaves(self.kit_components)

    @dataset
    def certified_costs(self) -> DataFrame:
        return certification.certified_costs(*self.share("costs_as_of", "kit_leaves"))

    @dataset
    def cost_exceptions(self) -> DataFrame:
        return certification.cost_exceptions(
            *self.share("costs_as_of", "kit_leaves"), self.cost_months
        )

    @dataset
    def effective_costs(self) -> DataFrame:
        return valuation.effective_costs(
            self.cost_history,
            self.erp_history,
            self.item_master,
            self.settings.valuation_cutoff,
        )

    @dataset
    def repurchase_prices(self) -> DataFrame:
        return valuation.repurchase_prices(
            self.item_master, fx_files.mark_current(self.fx_quotes)
        )

    @dataset
    def valued_stock(self) -> DataFrame:
        report = printouts.stock_report(self.landed_files)
        return valuation.value_stock_report(
            report, *self.share("effective_costs", "kit_leaves")
        )

    @dataset
    def remediation_candidates(self) -> DataFrame:
        inputs = (
            self.item_master,
            self.cost_history,
            self.erp_history,
            self.opening_overrides,
        )
        return opening.remediation_candidates(*inputs, self.settings.current_year)

    @dataset
    def cost_ratings(self) -> DataFrame:
        return flags.rate_cost_quality(
            self.cost_history,
            flags.find_movement_anomalies(self.stock_entries),
            self.repurchase_prices,
        )

    # Sales and their cost components.

    @dataset
    def chosen_headers(self) -> DataFrame:
        return (
            self.sale_docs
            if self.months is None
            else self.sale_docs.filter(date_in_months("doc_date", self.months))
        )

    @dataset
    def chosen_lines(self) -> DataFrame:
        return self._of_chosen_headers(self.sale_doc_details.drop("description"))

    def _of_chosen_headers(self, df: DataFrame) -> DataFrame:
        """Filter a table with no date column to the selected headers, pruning by ID range if ``months`` is set."""
        if self.months is not None:
            return semi_join_with_pruning(df, self.chosen_headers, "sale_doc_id")
        if "sale_docs" in self.given:
            return df.join(
                hint_merge_if_large(self.sale_docs), "sale_doc_id", "left_semi"
            )
        return df

    def chosen_documents(self) -> list[DataFrame]:
        """Return the selected headers and their lines. If ``months`` is set, the lines are filtered only once."""
        if self.months is not None:
            self.will_share("chosen_lines")
        return [self.chosen_headers, self.chosen_lines]

    def documents_to_join(self) -> list[DataFrame]:
        """Return ``chosen_documents`` for joining. If most are selected, leave filtering the lines to the join."""
        return (
            [self.chosen_headers, self.sale_doc_details]
            if self._chooses_most
            else self.chosen_documents()
        )

    @cached_property
    def _chooses_most(self) -> bool:
        filters_lines = (
            self.months is not None or "sale_docs" in self.given
        ) and "chosen_lines" not in self.given
        return filters_lines and covers_most_keys(
            self.sale_doc_details, self.chosen_headers, "sale_doc_id"
        )

    @dataset
    def sales_lines(self) -> DataFrame:
        return lines.sales_lines(
            *self.documents_to_join(), self.customers, self.item_master, self.buckets
        )

    @dataset
    def sales_documents(self) -> DataFrame:
        return lines.sales_documents(self.sales_lines)

    def priced_lines(self, codes: Iterable[str]) -> DataFrame:
        """Return the sales lines with amount and origin columns for the given components, active or not."""
        pricer_factories = group_by_pricer(self.registry, codes)
        pricers = run_in_parallel(
            self.spark, [partial(factory, self) for factory in pricer_factories]
        )
        return reduce(lambda df, pricer: pricer(df), pricers, self.sales_lines)

    def component_rows(self, codes: Collection[str]) -> DataFrame:
        """Price the given components and return them in long format."""
        return pricing.to_long_rows(self.priced_lines(codes), codes)

    @dataset
    def line_margins(self) -> DataFrame:
        return with_line_block(
            assembly.with_margins(
                self.priced_lines(get_active_components(self.registry)), self.registry
            )
        )

    @dataset
    def costed_lines(self) -> DataFrame:
        return self.priced_lines([pricing.COGS]).withColumnRenamed(
            pricing.amount_column_name(pricing.COGS), "cogs"
        )

    @dataset
    def line_cogs(self) -> DataFrame:
        return self.costed_lines.filter("cogs IS NOT NULL").selectExpr(
            "sale_doc_id", "year", "month", "item", "cogs"
        )

    @dataset
    def product_cogs(self) -> DataFrame:
        return masters.exclude_packaging(self.line_cogs, self.item_master)

    @dataset
    def packaging_used(self) -> DataFrame:
        return components.packaging_used(self.cost_history, self.item_master)

    @dataset
    def returned_goods(self) -> DataFrame:
        inputs = (
            self.sale_docs,
            self.sale_doc_details,
            self.stock_entries,
            self.item_master,
        )
        return statement.returned_goods(
            *inputs, self.cost_history, self.certified_costs
        )

    @dataset
    def legacy_cost_split(self) -> DataFrame:
        rates = self.rate_rules, self.item_type_rates, self.standard_costs
        return legacy_split.refresh_cost_split(
            *self.chosen_documents(), self.customers, self.item_master, *rates
        )

    @dataset
    def sales_extract(self) -> DataFrame:
        lines_with_rates = legacy_split.with_cost_rates(
            self.sales_lines, self.rate_rules, self.item_type_rates
        )
        deliveries = extract.deliveries(
            self._of_chosen_headers(self.sale_doc_shipping), self.provinces
        )
        return extract.sales_extract(
            lines_with_rates, self.item_master, self.parties, deliveries
        )

    # Transport.

    @dataset
    def invoice_shipping(self) -> DataFrame:
        bridge, shipments = self.gather("order_bridge", "carrier_shipments")
        return transport.invoice_shipping(
            bridge, self.sale_orders, shipments, self.months
        )

    @dataset
    def tariffed_documents(self) -> DataFrame:
        return transport.with_tariff_rule(*self.share("sales_documents", "tariff"))

    @dataset
    def document_transport(self) -> DataFrame:
        self.will_share("invoice_shipping")
        return transport.select_best_costs(
            *self.gather("tariffed_documents", "invoice_shipping")
        )

    @property
    def prices_in_buckets(self) -> bool:
        """Whether ``block_transport`` can be used instead of ``document_transport``."""
        document_datasets = {
            "sales_documents",
            "tariffed_documents",
            "document_transport",
        }
        return self.buckets > 0 and not document_datasets & self.given.keys()

    @dataset
    def long_documents(self) -> DataFrame:
        return lines.find_long_sales_documents(self.sales_lines)

    @dataset
    def tariffed_blocks(self) -> DataFrame:
        self.will_share("tariff")
        long_documents, tariff = self.gather("long_documents", "tariff")
        return transport.with_tariff_rule(
            lines.aggregate_documents_by_block(self.sales_lines, long_documents), tariff
        )

    @dataset
    def block_transport(self) -> DataFrame:
        """``document_transport`` repeated for each line block, computed within that block's bucket."""
        self.will_share("invoice_shipping")
        documents, shipping = self.gather("tariffed_blocks", "invoice_shipping")
        blocks = self.long_documents.select(*BLOCK_KEY).distinct()
        return transport.select_best_costs(
            documents, expand_to_blocks(shipping, blocks), BLOCK_KEY
        )

    @dataset
    def line_transport(self) -> DataFrame:
        return self.component_rows([pricing.TRANSPORT])

    @dataset
    def unattributed_shipments(self) -> DataFrame:
        return transport_checks.unattributed(self.carrier_shipments, self.order_bridge)

    # Links between documents.

    @dataset
    def order_bridge(self) -> DataFrame:
        return sales_links.order_bridge(
            self.sale_orders, self.sale_docs, self.cross_references, self.customers
        )

    @dataset
    def shipment_orders(self) -> DataFrame:
        return sales_links.shipment_orders(
            self.stock_entries, self.sale_orders, self.cross_references
        )

    @dataset
    def shipment_links(self) -> DataFrame:
        inputs = self.sale_orders, self.sale_docs, self.cross_references, self.customers
        return sales_links.link_shipments_to_invoices(
            *self.share("shipment_orders"), *inputs
        )

    @dataset
    def unbilled_shipments(self) -> DataFrame:
        return proposals.unbilled_shipments(*self.share("shipment_links"))

    @dataset
    def orphan_invoices(self) -> DataFrame:
        return proposals.orphan_invoices(self.sale_docs, *self.share("shipment_links"))

    @dataset
    def match_proposals(self) -> DataFrame:
        return proposals.propose_matches(
            self.unbilled_shipments, *self.share("orphan_invoices"), *self._contents()
        )

    @dataset
    def match_decisions(self) -> DataFrame:
        return matches.match_decisions(self.review_requests)

    @dataset
    def confirmed_matches(self) -> DataFrame:
        """Shipment-invoice pairs confirmed by accountants, restricted to proposed matches."""
        decisions, orphans = self.share("match_decisions", "orphan_invoices")
        confirmed_pairs = matches.get_confirmed_pairs(decisions)
        return proposals.filter_proposed_pairs(
            confirmed_pairs, self.unbilled_shipments, orphans, *self._contents()
        )

    def _contents(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the source tables for shipped and invoiced items."""
        return self.stock_entries, self.sale_doc_details, self.item_master

    @dataset
    def product_lines(self) -> DataFrame:
        return movements.product_lines(self.stock_entries, self.item_master)

    @dataset
    def invoiced_products(self) -> DataFrame:
        return substitutions.invoiced_products(self.sale_doc_details, self.item_master)

    @dataset
    def suspect_shipments(self) -> DataFrame:
        self.will_share("shipment_links")
        return substitutions.suspect_shipments(
            *self.gather("shipment_links", "product_lines", "invoiced_products")
        )

    @dataset
    def substitutions(self) -> DataFrame:
        self.will_share("suspect_shipments", "invoiced_products")
        inputs = self.gather(
            "suspect_shipments", "cost_history", "product_lines", "invoiced_products"
        )
        return substitutions.value_substitutions(*inputs)

    @dataset
    def note_links(self) -> DataFrame:
        return purchase_links.link_notes_to_invoices(
            self.purchase_docs, self.cross_references
        )

    @dataset
    def receipt_links(self) -> DataFrame:
        inputs = self.product_lines, self.purchase_docs, self.cross_references
        return purchase_links.link_receipts_to_invoices(*inputs, self.postings)

    # General ledger and reconciliation.

    @dataset
    def postings(self) -> DataFrame:
        return ledger.get_mapped_postings(self.ledger_lines, self.account_map)

    @dataset
    def account_totals(self) -> DataFrame:
        return ledger.account_totals(self.postings)

    @dataset
    def stock_flows(self) -> DataFrame:
        return flows.stock_flows(self.product_lines, self.cost_history)

    def unmatched_shipments(self, condition: str) -> DataFrame:
        """Value the rows of ``flows.classify_shipments`` that satisfy ``condition`` and have no confirmed match."""
        confirmed, history = self.gather("confirmed_matches", "cost_history")
        shipments = (
            flows.classify_shipments(self.shipment_links)
            .filter(condition)
            .join(confirmed, "entry_id", "left_anti")
        )
        return flows.add_shipment_values(shipments, self.product_lines, history)

    @dataset
    def cutoff_shipments(self) -> DataFrame:
        shipments = self.unmatched_shipments(flows.IN_YEAR_END_CUTOFF)
        return shipments.select("entry_id", "customer", "shipped_on", "cause", "value")

    @dataset
    def orderless_shipments(self) -> DataFrame:
        inputs = self.stock_entries, self.product_lines, self.customers
        return flows.orderless_shipments(
            *self.gather("shipment_links", "cost_history"), *inputs
        )

    @dataset
    def packaging_postings(self) -> DataFrame:
        return packaging.packaging_postings(self.ledger_lines)

    @dataset
    def packaging_receipts(self) -> DataFrame:
        return packaging.packaging_receipts(self.stock_entries, self.item_master)
