"""Tests for parsing and loading landed files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from marginloom.plans import loads, reports, reviews
from marginloom.plans.books import Books
from marginloom.sources import carrier_files, fx_files, printouts, requests
from marginloom.sources.landed import read_files
from marginloom.storage import tables
from tests.erp_rows import make_carrier_bill, make_landed_file, tariff_file, values


def make_rates_file(
    file_id: int,
    rate_date: str,
    *quotes: str,
    ending: str = "</e:Envelope>",
    **columns: str,
) -> dict:
    cubes = "".join(f"<Cube {quote}/>" for quote in quotes)
    return make_landed_file(
        file_id,
        "fx",
        f"<e:Envelope xmlns:e='urn:e' xmlns='urn:r'><Cube><Cube time='{rate_date}'>{cubes}</Cube></Cube>{ending}",
        **columns,
    )


def test_carrier_layouts_are_detected_per_file(make_books):
    files_df = make_books(
        landed_files=[
            make_landed_file(
                1,
                "carrier",
                "\N{BYTE ORDER MARK}",
                " TOTÀLE\tN  Rif. Cliente\tMese\tANNO\tNolo\tOther\r",
                "\t a;b \t3\t2026\t1,5\tx\r",
                "",
                "\t\t\t",
                "9\tshort\t4\t2026",
            ),
            make_landed_file(
                2,
                "carrier",
                "Anno,Mese,Totale,N. rif. Cliente,Prov. Destinatario",
                '2026,5,"€ 1.200,50","say ""hi"", twice",' + "p" * 30,
            ),
            make_landed_file(3, "carrier", "Anno;Nolo", "2026;1"),
            make_landed_file(4, "carrier", ""),
            make_landed_file(5, "carrier", "Anno;Mese;Totale"),
        ]
    ).landed_files
    shipments_df = carrier_files.parse_shipments(files_df)
    assert values(
        shipments_df, "file_id", "record_no", "month", "order_ref", "total", "province"
    ) == [
        (1, 1, 3, "a;b", 1.5, None),
        (1, 3, 4, "short", 9, None),
        (2, 1, 5, 'say "hi", twice', 1200.5, "p" * 20),
    ]
    assert values(carrier_files.refused_files(files_df), "file_id", "reason") == [
        (3, "missing columns: mese, totale"),
        (4, "missing columns: anno, mese, totale"),
    ]
    assert values(
        carrier_files.preview_files(files_df),
        "file_id",
        "accepted",
        "records",
        "months",
    ) == [
        (1, True, 3, [3, 4]),
        (2, True, 1, [5]),
        (3, False, 0, []),
        (4, False, 0, []),
        (5, True, 0, []),
    ]


def test_carrier_bill_is_overwritten_only_by_newer_version(make_books, warehouse):
    files_df = make_books(
        landed_files=[
            make_carrier_bill(
                1,
                "2026;3;Fast;;S;a;1",
                "2026;3;Fast;;S;a;1",
                "2026;3;Slow;;S;b;2",
                "2026;4;Fast;;S;c;3",
            ),
            make_carrier_bill(
                2,
                "2026;3;Fast;;S;a;10",
                "2026;3;Slow;;S;b;20",
                received_at="2026-05-01",
            ),
        ]
    ).landed_files

    def read_totals() -> list[float]:
        return values(warehouse.read(tables.CARRIER_SHIPMENTS), "total")

    loads.load_carrier_bills(warehouse, files_df.filter("file_id = 1"))
    assert read_totals() == [1, 1, 2, 3]
    loads.load_carrier_bills(warehouse, files_df.filter("file_id = 2"), carrier="Fast")
    assert read_totals() == [2, 3, 10]
    loads.load_carrier_bills(warehouse, files_df.filter("file_id = 1"))
    assert read_totals() == [2, 3, 10]
    loads.remove_carrier_bill(warehouse, 2026, 3, "Fast", None)
    assert read_totals() == [2, 3]


def test_invalid_record_rejects_whole_tariff_file_and_dry_run_writes_nothing(
    make_books, warehouse
):
    valid_record = "*;*;0;1;5;2026-01-01;"
    files_df = make_books(
        landed_files=[
            tariff_file(1, "  # a comment", ";; ;1.000,5;7.25;20260101;" + "n" * 250),
            tariff_file(
                2,
                valid_record,
                "*;*;2;2;5;2026-01-01;",
                "*;*;0;1;-5;2026-01-01;",
                "*;*;0;x;5;2026-01-01;",
                "*;*;0;1;5;30/02/2026;",
            ),
            make_landed_file(
                3, "tariff", "canale;area;peso_da_kg;peso_a_kg;valido_dal;note"
            ),
        ]
    ).landed_files
    result = loads.load_tariff(warehouse, files_df, dry_run=True)
    assert values(
        result.rows, "channel", "weight_from", "weight_to", "cost", "note"
    ) == [("*", 0, 1000.5, 7.25, "n" * 200)]
    assert values(result.problems, "file_id", "record_no", "reason") == [
        (2, 2, "the band does not end above its start"),
        (2, 3, "negative cost"),
        (2, 4, "unreadable number"),
        (2, 5, "unreadable date"),
        (3, 0, "missing columns: costo_eur"),
    ]
    assert not warehouse.has(tables.TARIFF) and not warehouse.has(tables.FILE_PROBLEMS)


def test_tariff_load_overwrites_matching_effective_dates_and_preserves_other_rules(
    make_books, warehouse
):
    books = make_books(
        landed_files=[
            tariff_file(
                1,
                "*;*;0;1;1;2025-01-01;",
                "*;*;0;1;2;2026-01-01;",
                "*;*;1;2;3;2026-01-01;",
            ),
            tariff_file(2, "*;*;0;1;20;2026-01-01;", received_at="2026-02-01"),
        ]
    )
    loads.load_tariff(warehouse, books.landed_files.filter("file_id = 1"))
    reviews.set_tariff_rule(
        books,
        warehouse,
        datetime.date(2025, 1, 1),
        (Decimal(1), Decimal(5)),
        Decimal("4.50"),
    )
    loads.load_tariff(warehouse, books.landed_files.filter("file_id = 2"))
    assert values(warehouse.read(tables.TARIFF), "cost") == [1, 4.5, 20]
    assert values(
        reviews.set_tariff_rule(
            books, warehouse, datetime.date(2025, 1, 1), (Decimal(0), Decimal(1)), None
        ),
        "cost",
    ) == [4.5, 20]
    with pytest.raises(ValueError, match="band"):
        reviews.set_tariff_rule(
            books,
            warehouse,
            datetime.date(2025, 1, 1),
            (Decimal(2), Decimal(1)),
            Decimal(1),
        )


def test_derived_tariff_file_round_trips(spark, data_dir, warehouse, tmp_path):
    tariff_dir = str(tmp_path / "tariff")
    derived_df = reports.propose_tariff(
        Books(spark, data_dir), tariff_dir, 2026, datetime.date(2026, 7, 1)
    )
    result = loads.load_tariff(warehouse, read_files(spark, tariff_dir, "tariff"))
    columns = "channel", "area", "weight_from", "weight_to", "cost"
    assert result.problems.isEmpty()
    assert values(warehouse.read(tables.TARIFF), *columns) == values(
        derived_df, *columns
    )
    assert set(values(warehouse.read(tables.TARIFF), "valid_from")) == {"2026-07-01"}


def test_fx_load_upserts_rates_from_newer_files_and_rejects_malformed_files(
    make_books, warehouse
):
    files_df = make_books(
        landed_files=[
            make_rates_file(
                1,
                "2026-01-02",
                "currency='USD' rate='1.1'",
                "currency='GBP' rate='0.8'",
                "currency='GBP' rate='0.9'",
            ),
            make_rates_file(
                2,
                "2026-01-02",
                "currency='USD' rate='1.2'",
                "currency='GBP' rate='n/a'",
                received_at="2026-05-01",
            ),
            make_rates_file(
                3, "2026-01-03", "currency='USD' rate='1.3'", "currency='GBP'"
            ),
            make_rates_file(
                4, "2026-01-04", "currency='USD' rate='9'", ending="</e:Env"
            ),
            make_rates_file(
                5,
                "2026-01-04",
                "currency='USD' rate='9'",
                ending="</e:Envelope> and more",
            ),
            make_rates_file(6, "2026-02-30", "currency='USD' rate='9'"),
        ]
    ).landed_files
    loads.load_fx_rates(warehouse, files_df.filter("file_id = 2"))
    loads.load_fx_rates(warehouse, files_df)
    rates_df = fx_files.mark_current(warehouse.read(tables.FX_QUOTES))
    assert values(rates_df, "currency", "rate_date", "rate", "is_current") == [
        ("GBP", "2026-01-02", 0.9, True),
        ("USD", "2026-01-02", 1.2, False),
        ("USD", "2026-01-03", 1.3, True),
    ]
    assert values(warehouse.read(tables.FILE_PROBLEMS), "file_id", "reason") == [
        (4, "not well-formed XML"),
        (5, "not well-formed XML"),
        (6, "no valid date"),
    ]


def test_loads_only_complete_and_correctly_typed_requests(make_books, sql_settings):
    sql_settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    line = (
        '{"id": 1, "at": "2026-01-01T03:00:00", "action": "certify", "note": "\\u00e8"}'
    )
    malformed = [
        line[:-1],
        line + "x",
        line + "," + line,
        f"[{line}]",
        line.replace("1,", '"1",', 1),
        line.replace('"certify"', "7"),
    ]
    malformed += [
        line.replace("2026-01-01T03:00:00", "soon"),
        line.replace('"2026-01-01T03:00:00"', "5"),
    ]
    invalid_year_line = '{"id": 2, "at": "2026-01-01T04:00:00+01:00", "action": "rule", "year": "next", "user": "ada"}'
    books = make_books(
        landed_files=[
            make_landed_file(1, "requests", *malformed, "", line, invalid_year_line),
            make_landed_file(2, "requests", line.replace("certify", "match")),
        ]
    )
    loaded_df = books.review_requests.selectExpr(
        "*", "unix_seconds(requested_at) % 86400 div 3600 AS utc_hour"
    )
    assert values(
        loaded_df,
        "request_id",
        "action",
        "user_name",
        "remove",
        "note",
        "year",
        "utc_hour",
    ) == [
        (1, "certify", "dashboard", False, "è", None, 3),
        (2, "rule", "ada", False, None, None, 3),
    ]
    assert values(requests.unreadable_lines(books.landed_files), "record_no") == list(
        range(1, len(malformed) + 1)
    )


def test_printout_parsers_skip_footers_and_malformed_records(make_books):
    files_df = make_books(
        landed_files=[
            make_landed_file(
                1,
                "stock_report",
                "header;;;;;;;;",
                " A ;;1.234,5;MPP;1.5;EUR;n.d.;PZ;",
                "",
                "End;;",
                "B;;1;;2;;3;;x;extra",
            ),
            make_landed_file(
                2,
                "balances",
                "header",
                "00041300;2026;3145728;0;10.50;",
                "00041300;2026;3145730;1;oops;1",
                "cut;2026",
            ),
        ]
    ).landed_files
    assert values(
        printouts.stock_report(files_df),
        "line_no",
        "item",
        "qty",
        "price",
        "report_value",
        "category",
    ) == [
        (2, "A", 1234.5, 1.5, 0, ""),
        (5, "B", 1, 2, 3, "x"),
    ]
    assert values(printouts.parse_account_balances(files_df), "balance") == [10.5]


def test_all_rejected_files_are_recorded_and_counted(make_books, warehouse, caplog):
    files_df = make_books(
        landed_files=[
            make_landed_file(file_id, "carrier", "Anno;Mese") for file_id in range(25)
        ]
    ).landed_files
    for _ in range(2):
        loads.record_problems(warehouse, files_df, "carrier")
    assert (
        values(warehouse.read(tables.FILE_PROBLEMS), "reason")
        == ["missing columns: totale"] * 25
    )
    assert (
        "25 carrier files" in caplog.text
        and f"{warehouse.root}/file_problems" in caplog.text
    )


def test_load_summary_excludes_superseded_bills(make_books, warehouse):
    files_df = make_books(
        landed_files=[
            make_carrier_bill(
                1,
                "2026;3;Fast;;S;a;100",
                "2026;4;Fast;;S;b;2",
                '2026;3;Slow;;"S""";BOX 12"" X;3',
            ),
            make_carrier_bill(2, "2026;3;Fast;;S;a;10", received_at="2026-05-01"),
        ]
    ).landed_files
    loaded_df = loads.load_carrier_bills(warehouse, files_df).rows
    assert values(
        loads.summarize_bills(loaded_df), "carrier", "shipments", "total", "months"
    ) == [
        ("Fast", 2, 12, "2026-03, 2026-04"),
        ("Slow", 1, 3, "2026-03"),
        ("all carriers", 3, 15, "2026-03, 2026-04"),
    ]
    assert values(
        loaded_df.filter("carrier = 'Slow'"), "shipment_type", "order_ref"
    ) == [('S"', 'BOX 12"" X')]


def test_fx_rates_are_parsed_at_any_depth_only_from_well_formed_xml(make_books):
    cube = "<Cube time='2026-01-02'><Cube currency='USD' rate='1.1'/></Cube>"
    valid = [
        cube,
        f"<?xml version='1.0'?>\n<E><A><Cube>{cube}</Cube></A><Cube time='2026-01-03'/></E>\n<!-- end -->",
    ]
    prologs = [
        "<!DOCTYPE E [<!ELEMENT E ANY>]>",
        "<?xml version='1.0'?>\n<!-- daily - rates -->\n<?page 1?><!DOCTYPE E SYSTEM 'a>b.dtd'>",
        """<!DOCTYPE E [<!-- don't ]> stop --><!ATTLIST E note CDATA "]>">] >""",
    ]
    valid += [f"{prolog}<E>{cube}</E>" for prolog in prologs]
    malformed = [
        f"<E>{cube}</E><E>",
        f"<E>{cube}</E><E/>",
        f"<E>&nbsp;{cube}</E>",
        f"<E a='1' a='2'>{cube}</E>",
        "",
        "text",
    ]
    malformed += [
        f"<!DOCTYPE E [<!ELEMENT E ANY><E>{cube}</E>",
        f"<E>{cube}</E><!DOCTYPE E>",
    ]
    files_df = make_books(
        landed_files=[
            make_landed_file(n, "fx", body) for n, body in enumerate(valid + malformed)
        ]
    ).landed_files
    assert values(fx_files.parse_quotes(files_df), "rate_date", "rate") == [
        ("2026-01-02", 1.1)
    ] * len(valid)
    assert values(fx_files.unreadable_files(files_df), "reason") == [
        "not well-formed XML"
    ] * len(malformed)


def test_tariff_load_treats_comma_as_decimal_separator_and_rejects_empty_files(
    make_books, warehouse
):
    files = [
        tariff_file(1, "*;*;0;1,234.5;5;2026-01-01;"),
        make_landed_file(2, "tariff"),
        make_landed_file(3, "tariff", "# nothing"),
    ]
    result = loads.load_tariff(
        warehouse, make_books(landed_files=files).landed_files, dry_run=True
    )
    assert values(result.rows, "weight_to") == [1.235]
    assert values(result.problems, "file_id", "record_no") == [(2, 0), (3, 0)]


def test_single_quoted_request_is_rejected_as_invalid_json(make_books):
    files_df = make_books(
        landed_files=[
            make_landed_file(
                1, "requests", "{'id':1,'at':'2026-01-01','action':'rule'}"
            )
        ]
    ).landed_files
    assert values(requests.unreadable_lines(files_df), "reason") == [
        "not a complete JSON object"
    ]
