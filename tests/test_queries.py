"""Test each built-in query on the sample ERP data against its SQL definition or, if it has none, its invariants."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from marginloom import definitions
from marginloom.catalog import discover_queries
from tests.sql_check import Definitions, assert_same_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL_DEFINITION = sorted(set(QUERIES) & set(definitions.names()))


@pytest.fixture(scope="module")
def result(
    spark: SparkSession, data_dir: str, request: pytest.FixtureRequest
) -> Iterator[Callable[[str], pa.Table]]:
    """Yield a result lookup by query name. Queries that selected tests are named after are prefetched concurrently."""
    pool = ThreadPoolExecutor(4)
    futures: dict[str, Future] = {}

    def submit_query(name: str) -> Future:
        if name not in futures:
            futures[name] = pool.submit(
                lambda: QUERIES[name](spark, data_dir).toArrow()
            )
        return futures[name]

    for test in request.session.items:
        for name in QUERIES:
            if test.module is request.module and (
                test.name.endswith(f"[{name}]") or test.name.startswith(f"test_{name}_")
            ):
                submit_query(name)
    yield lambda name: submit_query(name).result()
    pool.shutdown(cancel_futures=True)


def assert_no_rows(violations: pa.Table) -> None:
    assert violations.slice(0, 5).to_pylist() == []


def test_every_query_has_sql_definition_or_dedicated_test():
    untested = [
        name
        for name in QUERIES
        if name not in QUERIES_WITH_SQL_DEFINITION
        and not any(test.startswith(f"test_{name}_") for test in globals())
    ]
    assert untested == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITION)
def test_query_matches_its_sql_definition(name, result, expected):
    assert expected.table(name).num_rows > 0
    assert_same_rows(result(name), expected.table(name))


def test_standalone_sql_needs_only_the_source_tables(data_dir, expected):
    standalone_result = Definitions(data_dir).query(
        definitions.build_standalone_sql("cogs_bridge")
    )
    assert_same_rows(standalone_result, expected.table("cogs_bridge"))


def test_recost_and_propagate_matches_full_run_with_new_overrides(
    result, expected, data_dir
):
    with_new_overrides = Definitions(
        data_dir,
        {"merged": expected.table("opening_overrides_merge")},
        item_master="""
            SELECT item, i.* EXCLUDE (item, opening_override),
                   struct_pack(m.qty, m.pure_cost, m.charge_cost) AS opening_override
            FROM {table} i FULL JOIN merged m USING (item)""",
    )
    diff_sql = """
        SELECT sale_doc_id, line_no, a.month, a.item, b.mdc1 AS mdc1_before, a.mdc1 AS mdc1_after, a.mdc3 AS mdc3_after
        FROM line_margins b JOIN later a USING (sale_doc_id, line_no) WHERE a.mdc1 <> b.mdc1"""
    assert result("recost_and_propagate").num_rows > 0
    assert_same_rows(
        result("recost_and_propagate"),
        expected.query(
            diff_sql, "line_margins", later=with_new_overrides.table("line_margins")
        ),
    )


def test_transport_reprocess_matches_diff_of_two_full_runs(result, expected, data_dir):
    before_cutoff = Definitions(
        data_dir,
        landed_files="FROM {table} WHERE kind <> 'carrier' OR received_at < '2026-06-01'",
    )
    diff_sql = """
        SELECT sale_doc_id, max(b.tier) AS tier_before, max(a.tier) AS tier_after,
               coalesce(sum(b.amount), 0) AS transport_before, coalesce(sum(a.amount), 0) AS transport_after,
               sum(mdc3) AS mdc3_after
        FROM line_margins
        LEFT JOIN earlier b USING (sale_doc_id, line_no) LEFT JOIN transport_component a USING (sale_doc_id, line_no)
        GROUP BY sale_doc_id
        HAVING tier_before IS DISTINCT FROM tier_after OR transport_before <> transport_after"""
    assert result("transport_reprocess").num_rows > 0
    assert_same_rows(
        result("transport_reprocess"),
        expected.query(
            diff_sql, "line_margins", earlier=before_cutoff.table("transport_component")
        ),
    )


def test_commission_reprice_matches_full_run_with_new_rules(result, expected, data_dir):
    with_new_rules = Definitions(
        data_dir,
        {"merged": expected.table("commission_rules_merge")},
        rate_rules="""
            FROM {table} WHERE kind <> 'COMMISSION' UNION ALL BY NAME SELECT *, 'COMMISSION' AS kind FROM merged""",
    )
    diff_sql = """
        SELECT sale_doc_id, line_no, m.year, m.month, coalesce(b.amount, 0) AS commission_before,
               coalesce(a.amount, 0) AS commission_after, mdc2 AS mdc2_after, mdc3 AS mdc3_after
        FROM new_margins m
        LEFT JOIN commission_component b USING (sale_doc_id, line_no) LEFT JOIN repriced a USING (sale_doc_id, line_no)
        WHERE commission_before <> commission_after"""
    repriced_tables = {
        "new_margins": with_new_rules.table("line_margins"),
        "repriced": with_new_rules.table("commission_component"),
    }
    assert result("commission_reprice").num_rows > 0
    assert_same_rows(
        result("commission_reprice"),
        expected.query(diff_sql, "commission_component", **repriced_tables),
    )


def test_exception_lifecycle_matches_detection_history_across_runs(
    result, expected, data_dir
):
    before_cutoff = Definitions(
        data_dir, stock_entries="FROM {table} WHERE created_at < '2025-03-01'"
    )
    erp_costs_sql = """
        SELECT item, m.year, m.month, arg_max(cost, h.year * 12 + h.month) AS cost, NULL::DATE AS cost_month
        FROM costed_months m JOIN erp_cost_history h ON make_date(h.year, h.month, 1) <= first_day AND cost IS NOT NULL
        GROUP BY item, m.year, m.month"""
    with_erp_costs = Definitions(
        data_dir,
        {
            "cost_as_of_month": expected.query(
                erp_costs_sql, "costed_months", "erp_cost_history"
            )
        },
    )
    states_sql = """
        SELECT item, year, month, exception_type, culprit, if(3 IN runs, 'APERTA', 'RISOLTA') AS state,
               make_timestamp(2027, 1, if(runs = [1, 3], 3, runs[1]), 0, 0, 0) AS detected_at,
               make_timestamp(2027, 1, nullif(runs[-1], 3) + 1, 0, 0, 0) AS resolved_at
        FROM (
            SELECT item, year, month, exception_type, culprit, list(run ORDER BY run) AS runs
            FROM (SELECT *, 1 AS run FROM run1 UNION ALL SELECT *, 2 FROM run2
                  UNION ALL SELECT *, 3 FROM cost_exceptions)
            GROUP BY ALL)"""
    previous_runs = {
        "run1": before_cutoff.table("cost_exceptions"),
        "run2": with_erp_costs.table("cost_exceptions"),
    }
    assert_same_rows(
        result("exception_lifecycle"),
        expected.query(states_sql, "cost_exceptions", **previous_runs),
    )


def test_exception_lifecycle_counts_match_stored_exceptions(result, expected):
    counts_sql = "SELECT year, month, exception_type, state, count(*) AS exceptions FROM stored GROUP BY ALL"
    assert_same_rows(
        result("exception_lifecycle_counts"),
        expected.query(counts_sql, stored=result("exception_lifecycle")),
    )


def test_advertising_component_fully_allocates_each_budget_by_revenue(result, expected):
    violations_sql = """
        WITH budgets AS (
            SELECT channel AS category, year(valid_from) AS year, month(valid_from) AS month,
                   round(sum(rate), 2) AS spend
            FROM rate_rules WHERE kind = 'AD_SPEND' GROUP BY ALL
        ), due AS (
            SELECT *, sum(revenue) OVER (PARTITION BY category, year, month) AS whole
            FROM sales_in_context JOIN budgets USING (category, year, month)
            WHERE item_kind = 'MERCE' AND revenue > 0 AND spend > 0
        )
        SELECT sale_doc_id, line_no FROM due FULL JOIN shares USING (sale_doc_id, line_no, year, month)
        QUALIFY (channel = category AND abs(amount * whole - spend * revenue) < 0.01 * whole
                 AND sum(amount) OVER (PARTITION BY channel, year, month) = spend) IS NOT TRUE"""
    assert result("advertising_component").num_rows > 0
    assert_no_rows(
        expected.query(
            violations_sql, "sales_in_context", shares=result("advertising_component")
        )
    )


def test_unit_packaging_component_allocates_shipped_packaging_cost_by_quantity(
    result, expected
):
    violations_sql = """
        WITH used AS (
            SELECT year, month, round(sum((sold_qty * unit_cost)::DECIMAL(28, 8)), 2) AS spend
            FROM wap_rollforward JOIN packaging_items USING (item) GROUP BY ALL
        ), due AS (
            SELECT *, sum(qty) OVER (PARTITION BY year, month) AS units
            FROM load_sales_lines JOIN used USING (year, month) WHERE item_kind = 'MERCE' AND qty > 0 AND spend > 0
        )
        SELECT sale_doc_id, line_no FROM due FULL JOIN shares USING (sale_doc_id, line_no, year, month)
        QUALIFY (abs(amount * units - spend * qty) < 0.01 * units
                 AND sum(amount) OVER (PARTITION BY year, month) = spend) IS NOT TRUE"""
    allocations = result("unit_packaging_component")
    assert allocations.num_rows > 0
    assert_no_rows(
        expected.query(
            violations_sql,
            "wap_rollforward",
            "packaging_items",
            "load_sales_lines",
            shares=allocations,
        )
    )


def test_component_detail_reports_amounts_and_origins(result, expected):
    detail = result("component_detail")
    assert_same_rows(
        detail.drop_columns(["cost_group", "origin"]),
        expected.table("active_component_amounts"),
    )
    violations_sql = """
        SELECT d.* FROM detail d
        LEFT JOIN cogs_component USING (sale_doc_id, line_no) LEFT JOIN transport_component USING (sale_doc_id, line_no)
        LEFT JOIN commission_component USING (sale_doc_id, line_no) LEFT JOIN rate_rules USING (rule_id)
        WHERE (cost_group = ['Costo dei materiali', 'Costi commerciali', 'Costi di trasporto'][level] AND CASE component
            WHEN 'COSTO_VENDUTO' THEN contains(origin, cost_type)
            WHEN 'PROVVIGIONI' THEN contains(origin, rate || '%') AND contains(origin, 'channel ' || channel)
            WHEN 'TRASPORTO' THEN contains(origin, 'tier ' || tier) ELSE origin <> '' END) IS NOT TRUE"""
    assert_no_rows(
        expected.query(violations_sql, "active_component_amounts", detail=detail)
    )


def test_approximate_band_medians_are_within_rank_tolerance(result, expected):
    violations_sql = """
        SELECT year, nation, weight_from FROM priced_shipments FULL JOIN medians USING (year, nation, weight_from)
        GROUP BY year, nation, weight_from, shipments
        HAVING (count(total) = shipments AND bool_or(total = median_total) AND avg((total <= median_total)::INT) >= 0.49
                AND avg((total >= median_total)::INT) >= 0.49) IS NOT TRUE"""
    assert_no_rows(
        expected.query(
            violations_sql,
            "priced_shipments",
            medians=result("approximate_band_medians"),
        )
    )


def test_bridge_term_detail_sums_to_term_totals_for_every_period(result, expected):
    violations_sql = """
        SELECT year, term FROM cogs_bridge b LEFT JOIN detail d USING (year, month, term)
        WHERE term NOT IN ('spiegato', 'non_giust')
        GROUP BY year, month, term, b.value
        HAVING abs(coalesce(sum(d.value), 0) - b.value) > 1e-5 OR count(*) > 301 OR max(position) <> count(*)"""
    assert "" in result("bridge_term_detail")["subject"].to_pylist()
    assert_no_rows(
        expected.query(
            violations_sql, "cogs_bridge", detail=result("bridge_term_detail")
        )
    )


def test_landed_file_problems_report_rejected_files_and_records(result, expected):
    rejected_sql = """
        SELECT 'carrier' AS kind, file_id FROM carrier_file_preview WHERE NOT accepted
        UNION ALL SELECT kind, file_id FROM file_lines WHERE kind = 'requests' AND line <> '' AND NOT json_valid(line)
        UNION ALL SELECT kind, file_id FROM landed_files WHERE kind = 'fx' AND body NOT LIKE '%</%Envelope>%'"""
    problems = result("landed_file_problems")
    reported = expected.query(
        "SELECT kind, file_id FROM problems WHERE kind <> 'tariff'", problems=problems
    )
    assert_same_rows(reported, expected.query(rejected_sql, "carrier_file_preview"))
    assert "tariff" in problems["kind"].to_pylist()
    assert_no_rows(
        expected.query("FROM problems JOIN tariff_load USING (file_id)", "tariff_load")
    )
