"""Line-level contribution margins, inventory cost and ledger reconciliation on Apache Spark."""

from marginloom.functions.periods import Month, Span
from marginloom.margins.registry import COMPONENTS, Component
from marginloom.plans.books import Books
from marginloom.session import build_session
from marginloom.settings import Settings
from marginloom.storage.warehouse import Warehouse

__all__ = [
    "COMPONENTS",
    "Books",
    "Component",
    "Month",
    "Settings",
    "Span",
    "Warehouse",
    "build_session",
]
