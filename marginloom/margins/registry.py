"""Registry of cost components, their inputs and how each contributes to the margins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from marginloom.margins import components, pricing
from marginloom.transport.costs import price_transport, price_transport_to_the_cent

if TYPE_CHECKING:
    from marginloom.plans.books import Books

# A transform that adds a component's columns to the sales lines, preserving every row.
Pricer = Callable[[DataFrame], DataFrame]

LEVELS = (1, 2, 3)

# Every component supports STANDARD. LARGEST_REMAINDER makes line amounts sum to the document's transport cost.
STANDARD = "standard"
LARGEST_REMAINDER = "largest_remainder"

# Income statement headings.
MATERIAL_COSTS = "Costo dei materiali"
COMMERCIAL_COSTS = "Costi commerciali"
TRANSPORT_COSTS = "Costi di trasporto"
FINANCIAL_COSTS = "Costi finanziari"
PACKAGING_COSTS = "Imballi"


@dataclass(frozen=True)
class Component:
    """Definition of a cost component.

    Attributes:
        code: Identifier used in stored rows.
        level: First margin level it reduces (1 to 3), or None for overhead that is not allocated to lines.
        cost_group: Income statement heading.
        prepare: Factory that loads the component's inputs from ``Books`` and returns its pricer. Components that
            share a factory are priced together.
        sign: -1 for a cost, 1 for income.
        active: Whether the component is enabled.
        reads: Upstream stored or source tables, excluding sales lines. Changes to them invalidate its stored rows.
        other_methods: Alternatives to ``prepare``, keyed by pricing method name.
        method: Name of the selected pricing method.
    """

    code: str
    level: int | None
    cost_group: str
    prepare: Callable[[Books], Pricer] | None
    sign: int = -1
    active: bool = True
    reads: tuple[str, ...] = ()
    other_methods: Mapping[str, Callable[[Books], Pricer]] = field(
        default_factory=dict, hash=False
    )
    method: str = STANDARD

    def __post_init__(self) -> None:
        if not (self.code.isascii() and self.code.isidentifier()):
            raise ValueError(
                f"a component code names a folder and must be a plain word, not {self.code!r}"
            )
        if self.level not in (*LEVELS, None) or self.sign not in (-1, 1):
            raise ValueError(
                f"{self.code}: the level must be one of {LEVELS} or None, and the sign -1 or 1"
            )
        if self.level is not None and self.prepare is None:
            raise ValueError(f"{self.code}: a component with a level needs a pricer")
        if self.method not in (STANDARD, *self.other_methods):
            raise ValueError(
                f"{self.code}: choose from {[STANDARD, *self.other_methods]}, not {self.method!r}"
            )


def get_active_components(registry: Iterable[Component]) -> dict[str, Component]:
    """Return the active components that have a margin level, keyed by code."""
    return {
        component.code: component
        for component in registry
        if component.active and component.level is not None
    }


def override_components(
    registry: Iterable[Component],
    active: Mapping[str, bool] | None = None,
    methods: Mapping[str, str] | None = None,
) -> list[Component]:
    """Return a copy of the registry with active flags and pricing methods overridden by component code."""
    active, methods = active or {}, methods or {}
    return [
        replace(
            entry,
            active=active.get(entry.code, entry.active),
            method=methods.get(entry.code, entry.method),
        )
        for entry in registry
    ]


def group_by_pricer(
    registry: Iterable[Component], codes: Iterable[str]
) -> dict[Callable[[Books], Pricer], list[str]]:
    """Group the given component codes by pricer factory."""
    factories = {
        entry.code: entry.other_methods.get(entry.method, entry.prepare)
        for entry in registry
    }
    groups: dict[Callable[[Books], Pricer], list[str]] = {}
    for code in codes:
        if factories.get(code) is None:
            raise ValueError(f"{code} is not a component that prices lines")
        groups.setdefault(factories[code], []).append(code)
    return groups


def _build_cogs_pricer(books: Books) -> Pricer:
    return partial(components.price_cogs, certified_costs=books.certified_costs)


def _build_commission_pricer(books: Books) -> Pricer:
    lookup = components.build_commission_lookup(
        *books.share("sales_lines"), books.commission_rules
    )
    return partial(components.price_commissions, lookup=lookup)


def _build_platform_fee_pricer(books: Books) -> Pricer:
    return partial(components.price_platform_fees, rate_rules=books.rate_rules)


def _build_agent_commission_pricer(books: Books) -> Pricer:
    return components.price_agent_commissions


def _build_transport_pricer(books: Books) -> Pricer:
    books.will_share("sales_lines")
    return partial(price_transport, document_costs=_get_transport_costs(books))


def _build_exact_transport_pricer(books: Books) -> Pricer:
    books.will_share("sales_lines", "document_transport")
    return partial(
        price_transport_to_the_cent, document_costs=_get_transport_costs(books)
    )


def _get_transport_costs(books: Books) -> DataFrame:
    return (
        books.block_transport if books.prices_in_buckets else books.document_transport
    )


def _build_advertising_pricer(books: Books) -> Pricer:
    books.will_share("sales_lines")
    return partial(components.price_advertising, rate_rules=books.rate_rules)


def _build_unit_packaging_pricer(books: Books) -> Pricer:
    _, packaging_used = books.share("sales_lines", "packaging_used")
    return partial(components.price_unit_packaging, used=packaging_used)


def _build_variable_rate_pricer(books: Books) -> Pricer:
    return partial(components.price_variable_rates, rate_rules=books.rate_rules)


_RATE_SOURCES = ("rate_rules",)
COMPONENTS = (
    Component(
        pricing.COGS, 1, MATERIAL_COSTS, _build_cogs_pricer, reads=("certified_costs",)
    ),
    Component(
        pricing.COMMISSION,
        2,
        COMMERCIAL_COSTS,
        _build_commission_pricer,
        reads=("commission_rules",),
    ),
    Component(
        pricing.PLATFORM_FEE,
        2,
        COMMERCIAL_COSTS,
        _build_platform_fee_pricer,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.AGENT_COMMISSION, 2, COMMERCIAL_COSTS, _build_agent_commission_pricer
    ),
    Component(
        pricing.TRANSPORT,
        3,
        TRANSPORT_COSTS,
        _build_transport_pricer,
        reads=("tariff", "carrier_shipments", "order_bridge", "sale_orders"),
        other_methods={LARGEST_REMAINDER: _build_exact_transport_pricer},
    ),
    Component(pricing.RETURN_FREIGHT, None, TRANSPORT_COSTS, None, active=False),
    Component(
        pricing.UNIT_PACKAGING,
        2,
        PACKAGING_COSTS,
        _build_unit_packaging_pricer,
        active=False,
        reads=("cost_history",),
    ),
    Component(
        pricing.ADVERTISING,
        3,
        COMMERCIAL_COSTS,
        _build_advertising_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.COLLECTION,
        2,
        FINANCIAL_COSTS,
        _build_variable_rate_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.INSURANCE,
        2,
        FINANCIAL_COSTS,
        _build_variable_rate_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.INTEREST,
        2,
        FINANCIAL_COSTS,
        _build_variable_rate_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.PACKAGING,
        2,
        PACKAGING_COSTS,
        _build_variable_rate_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.LOGISTICS,
        2,
        PACKAGING_COSTS,
        _build_variable_rate_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
    Component(
        pricing.BONUS,
        2,
        COMMERCIAL_COSTS,
        _build_variable_rate_pricer,
        active=False,
        reads=_RATE_SOURCES,
    ),
)
