"""Three streaming feeds that merge each micro-batch into a warehouse table.

State lives in the target table, partitioned by month, so a batch rewrites only the affected months and late
data is never dropped. A batch's rows and ID are committed atomically, which makes writes idempotent: when Spark
replays a batch after a restart, the feed skips it if it was already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marginloom.costing import movements
from marginloom.functions.periods import collect_distinct_months
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import short_lived_scratch, stage
from marginloom.plans import loads, reviews
from marginloom.sources import erp
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """A source table and the function that applies each of its micro-batches to the warehouse."""

    name: str
    source: str
    apply: Callable[[Warehouse, DataFrame], object]

    def start(
        self,
        warehouse: Warehouse,
        data_dir: str,
        files_per_batch: int = 1000,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the stream: process available data and stop, or keep running at an interval like ``"5 minutes"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse.refresh()
            if batch_id > warehouse.last_batch(self.name):
                with short_lived_scratch(warehouse.spark), warehouse.transaction():
                    self.apply(warehouse, batch_df)
                    warehouse.record_batch(self.name, batch_id)

        return (
            erp.stream_table(warehouse.spark, data_dir, self.source, files_per_batch)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/_feeds/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, warehouse: Warehouse, data_dir: str, files_per_batch: int = 1000
    ) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(warehouse, data_dir, files_per_batch).awaitTermination()


def add_stock_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Add new stock entries to the totals of their posting months."""
    new_movements = movements.monthly_movements(entries)
    if not warehouse.has(tables.MOVEMENTS):
        warehouse.replace(tables.MOVEMENTS, new_movements)
        return
    new_movements = stage(new_movements, "new-movements")
    months = collect_distinct_months(new_movements)
    totals = movements.aggregate_movements(
        union_by_name(warehouse.read(tables.MOVEMENTS, months), new_movements)
    )
    warehouse.replace(tables.MOVEMENTS, totals, months)


STOCK_MOVEMENTS = Feed("stock_movements", "stock_entries", add_stock_entries)
CARRIER_BILLS = Feed("carrier_bills", "landed_files", loads.load_carrier_bills)
CERTIFICATIONS = Feed("certifications", "landed_files", reviews.record_requests)
FEEDS = {feed.name: feed for feed in (STOCK_MOVEMENTS, CARRIER_BILLS, CERTIFICATIONS)}
