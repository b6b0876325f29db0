"""Reconciliation tests against a small company's hand-calculated year. Unit costs are constant: TAP 10, HOSE 4."""

from __future__ import annotations

import json

import pytest

from marginloom import Books, Span, codes
from marginloom.codes import (
    ADJUSTMENT,
    PURCHASE,
    REF_PURCHASE_INVOICE,
    REF_STOCK_ENTRY,
    RETURN_TO_STOCK,
    SHIPMENT,
)
from marginloom.plans import links, reports, reviews
from marginloom.sources.landed import read_files
from marginloom.storage import tables
from tests.erp_rows import (
    customer,
    derived,
    make_stock_entry,
    good,
    make_landed_file,
    line,
    order,
    make_posting,
    make_sale,
    values,
    write_sources,
)

# TAP goods receipts by entry ID: (quantity, receipt date, invoice accrual date).
RECEIPTS = {
    21: (1, "2026-01-10", None),
    22: (2, "2026-03-10", "2026-04-02"),
    23: (3, "2026-02-10", "2025-12-20"),
    24: (4, "2026-04-10", "2026-03-20"),
    25: (5, "2026-03-10", "2026-02-20"),
}
FIRST_QUARTER = {
    "cogs": 220,
    "rim_iniz": 100,
    "rim_fin": 54,
    "uscita_prec": 20,
    "uscita_diff": 30,
    "fatt_nonsped": -70,
    "sost_sped": -6,
    "fba": 80,
    "resi": -10,
    "rettneg": 60,
    "rettpos": -20,
    "ricnf_oneri": 9,
    "ricnf_nofatt": -10,
    "ricnf_dopo": -20,
    "ricnf_prec": -30,
    "fatt_carico_dopo": 40,
    "glnodoc": 13,
    "spiegato": 460,
    "non_giust": -18,
    "bilancio": 442,
}


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    documents = []
    references = []
    postings = [make_posting(1, "06013000", 9, "2026-02-01")]
    postings.append(
        make_posting(2, "06011000", 13, "2026-03-01", notes="manual accrual")
    )
    for entry_id, (qty, receipt_date, accrual_date) in RECEIPTS.items():
        note_id, invoice_id = entry_id + 500, entry_id + 600
        documents.append(
            {
                "purchase_doc_id": note_id,
                "doc_type": codes.SUPPLIER_DELIVERY_NOTE,
                "doc_date": receipt_date,
            }
        )
        references.append(derived(note_id, entry_id, REF_STOCK_ENTRY))
        if accrual_date:
            documents.append(
                {
                    "purchase_doc_id": invoice_id,
                    "doc_type": codes.PURCHASE_INVOICE,
                    "doc_date": accrual_date,
                }
            )
            references.append(derived(note_id, invoice_id, REF_PURCHASE_INVOICE))
            invoice_ref = {"ref_type": REF_PURCHASE_INVOICE, "ref_id": invoice_id}
            postings.append(
                make_posting(
                    invoice_id, "06011000", 10 * qty, accrual_date, **invoice_ref
                )
            )
    invoices = {
        101: ("2025-12-20", 2),
        102: ("2026-02-20", 11),
        103: ("2026-03-05", 1),
        104: ("2026-02-05", 7),
    }
    invoices[105] = ("2026-03-20", 3)
    balance_lines = [
        "account;fiscal_year;balance_type;month;debit;credit",
        "00041000;2026;3145728;0;1500;0",
    ]
    balance_lines += ["00041000;2026;3145730;2;0;30", "00041000;2026;3145730;3;0;300"]
    unit_costs = {"TAP": 10, "HOSE": 4}
    source_dir = write_sources(
        tmp_path_factory.mktemp("erp"),
        parties=[customer(party_name="Bagni Rossi")],
        item_master=[
            good(item, balances=[{"fiscal_year": 2026, "opening_qty": 100}])
            for item in unit_costs
        ],
        erp_wap=[
            {
                "item": item,
                "depot": "",
                "period_end": "2025-12-31",
                "wap_cost": unit_costs[item],
            }
            for item in unit_costs
        ],
        sale_docs=[
            make_sale(invoice_id, doc_date)
            for invoice_id, (doc_date, _) in invoices.items()
        ],
        sale_doc_details=[
            line(invoice_id, 1, "TAP", qty) for invoice_id, (_, qty) in invoices.items()
        ],
        sale_orders=[
            *(
                order(order_id, str(100 + order_id), "2026-01-01")
                for order_id in (1, 2, 3)
            ),
            order(4, "104", "2026-02-01", fully_delivered="No"),
            order(5, "by phone"),
        ],
        stock_entries=[
            make_stock_entry(11, "2026-01-05", SHIPMENT, ("TAP", 2, 0, 1)),
            make_stock_entry(12, "2026-03-02", SHIPMENT, ("TAP", 11, 0, 2)),
            make_stock_entry(13, "2026-03-06", SHIPMENT, ("HOSE", 1, 0, 3)),
            make_stock_entry(
                14, "2026-03-15", SHIPMENT, ("TAP", 3, 0, 5), doc_no="DN-14"
            ),
            make_stock_entry(
                15, "2026-01-15", SHIPMENT, ("TAP", 8), party=codes.FULFILMENT_WAREHOUSE
            ),
            make_stock_entry(16, "2026-03-16", RETURN_TO_STOCK, ("TAP", 1)),
            make_stock_entry(17, "2026-03-17", ADJUSTMENT, ("TAP", 6), reason="RI-NEG"),
            make_stock_entry(18, "2026-02-18", ADJUSTMENT, ("TAP", 2), reason="RI-POS"),
            make_stock_entry(19, "2026-03-19", SHIPMENT, ("HOSE", 3)),
            *(
                make_stock_entry(
                    entry_id,
                    receipt_date,
                    PURCHASE,
                    ("TAP", qty, 10 * qty),
                    reason=codes.GOODS_RECEIPT,
                )
                for entry_id, (qty, receipt_date, _) in RECEIPTS.items()
            ),
        ],
        purchase_docs=documents,
        cross_references=references,
        ledger_lines=postings,
        landed_files=[make_landed_file(1, "balances", *balance_lines)],
    )
    return Books(spark, source_dir)


def compute_bridge_terms(books: Books, **options: bool) -> dict[str, float]:
    return dict(
        values(reports.cogs_bridge(books, Span(2026, 1, 3), **options), "term", "value")
    )


def test_first_quarter_and_march_match_hand_calculated_terms(books):
    rows = reports.reconcile_periods(
        books, [Span(2026, 1, 3), Span(2026, 3, 3)]
    ).collect()

    def get_measures(first_month: int, report_name: str) -> dict[str, float]:
        return {
            row.measure: row.value
            for row in rows
            if (row.first_month, row.report) == (first_month, report_name)
        }

    assert get_measures(1, "BRIDGE") == pytest.approx(FIRST_QUARTER)
    march_overrides = {
        "cogs": 40,
        "rim_iniz": 140,
        "uscita_prec": 110,
        "fatt_nonsped": 0,
        "fba": 0,
        "rettpos": 0,
    }
    march_overrides |= {
        "ricnf_oneri": 0,
        "ricnf_nofatt": 0,
        "ricnf_prec": -50,
        "spiegato": 401,
        "non_giust": -18,
    }
    march_overrides["bilancio"] = 383
    assert get_measures(3, "BRIDGE") == pytest.approx(FIRST_QUARTER | march_overrides)
    assert get_measures(3, "TIE_OUT")["earlier_change"] == -30
    assert get_measures(3, "PURCHASES") == {
        "ledger": 53,
        "received": 70,
        "difference": -17,
    }


def test_bridge_detail_includes_document_customer_and_cause(books):
    detail_df = reports.build_cogs_bridge_detail(books, [Span(2026, 1, 3)]).filter(
        "term IN ('uscita_diff', 'glnodoc')"
    )
    assert values(
        detail_df,
        "subject_kind",
        "subject",
        "value",
        "cause",
        "description",
        "doc_no",
        "party_name",
    ) == [
        (
            "JOURNAL",
            "2",
            13,
            "booked without a purchase document",
            "manual accrual",
            None,
            None,
        ),
        (
            "STOCK_ENTRY",
            "14",
            30,
            "shipped but not invoiced",
            None,
            "DN-14",
            "Bagni Rossi",
        ),
    ]


def test_bridge_uses_stored_decisions_and_links(spark, books, warehouse, tmp_path):
    links.store_all_links(books, warehouse, 2026)
    # This synthetic request is never added to the source files.
    confirmation = {
        "id": 1,
        "at": "2026-05-01",
        "action": "match",
        "entry_id": 14,
        "invoice_id": 105,
    }
    (tmp_path / "request").write_text(json.dumps({**confirmation, "choice": "confirm"}))
    reviews.apply_requests(
        books, warehouse, read_files(spark, str(tmp_path), "requests")
    )
    terms = compute_bridge_terms(
        links.with_stored_links(books, warehouse, [2026]), orderless=True
    )
    assert (terms["uscita_diff"], terms["non_giust"]) == pytest.approx((12, 0))

    warehouse.replace(
        tables.RECEIPT_LINKS,
        warehouse.read(tables.RECEIPT_LINKS).filter("entry_id <> 21"),
    )
    terms = compute_bridge_terms(links.with_stored_links(books, warehouse, [2026]))
    assert (terms["uscita_diff"], terms["ricnf_nofatt"]) == (0, 0)
