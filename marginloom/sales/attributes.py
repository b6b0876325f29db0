"""SQL expressions for sales attributes derived from the document header, customer and item."""

from __future__ import annotations

from marginloom import codes
from marginloom.functions.amounts import coalesce_zero
from marginloom.functions.sql import decode, case_when, literal, is_in
from marginloom.functions.text import trim_to_null

# Maps ISO country codes to the area names used by tariffs and commission rules. A missing country is domestic.
COUNTRY_NAMES = {
    "": codes.DOMESTIC,
    "IT": codes.DOMESTIC,
    "FR": "FRANCIA",
    "DE": "GERMANIA",
    "ES": "SPAGNA",
    "PT": "PORTOGALLO",
    "AT": "AUSTRIA",
    "BE": "BELGIO",
    "CZ": "REPUBBLICA CECA",
    "SK": "SLOVACCHIA",
    "CH": "SVIZZERA",
    "RO": "ROMANIA",
    "NL": "PAESI BASSI",
    "PL": "POLONIA",
}
# Channels served by the trade department; all others are online.
TRADE_CHANNELS = ("BTOB tradizionale", "Professionale", "Intercompany")
TRADE_DEPARTMENT = "BTOB"
ONLINE_DEPARTMENT = "ONLINE"
# Document type labels used in reports; all other sales documents are labeled as invoices.
DOCUMENT_TYPE_NAMES = {
    codes.CREDIT_NOTE: "Accredito",
    codes.REPLACEMENT: "Sostituzione gratuita",
    codes.RECEIPT: "Ricevuta",
}
INVOICE_NAME = "Fattura"

COUNTRY_NAME = decode("upper(trim(coalesce(country, '')))", COUNTRY_NAMES, codes.ABROAD)
MACRO_AREA = f"IF(country_name = {literal(codes.DOMESTIC)}, {literal(codes.DOMESTIC)}, {literal(codes.ABROAD)})"
CHANNEL = (
    f"coalesce({trim_to_null('category_notes')}, category, {literal(codes.UNKNOWN)})"
)
DEPARTMENT = case_when(
    {TRADE_DEPARTMENT: is_in("category_notes", TRADE_CHANNELS)}, ONLINE_DEPARTMENT
)
DOCUMENT_TYPE = decode("doc_type", DOCUMENT_TYPE_NAMES, INVOICE_NAME)
# Rates are agreed per customer category, except for the key account, which has its own rates.
RATE_KEY = f"IF(customer = {literal(codes.KEY_ACCOUNT)}, customer, category)"
ITEM_KIND = f"coalesce(item_kind, {literal(codes.OTHER_ITEM)})"
UNIT_WEIGHT = f"CAST({coalesce_zero('unit_weight')} AS DECIMAL(18, 9))"

IS_CREDIT_NOTE = f"(doc_type = {codes.CREDIT_NOTE})"
IS_SERVICE = f"(item_kind = {literal(codes.SERVICE)})"
# A credit note that adjusts the price without reversing the sale, so most costs of the sale are not refunded.
IS_PRICE_ONLY_CREDIT = f"({IS_CREDIT_NOTE} AND {is_in('credit_group', codes.REVERSAL_CREDIT_GROUPS)} IS NOT TRUE)"
LINE_WEIGHT = "CAST(abs(qty) * unit_weight AS DECIMAL(23, 13))"


def signed_amount(amount: str) -> str:
    """Return an expression that negates ``amount`` on credit notes, since the ERP stores it unsigned."""
    return f"IF({IS_CREDIT_NOTE}, -{amount}, {amount})"
