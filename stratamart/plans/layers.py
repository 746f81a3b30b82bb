"""Unified access to bronze, silver and gold, so checks and reports can run on a warehouse or on raw extracts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stratamart.feeds import Feed, to_ddl
from stratamart.plans.bronze import create_bronze_tables
from stratamart.plans.cleansing import clean_feed
from stratamart.plans.gold import StarSchema
from stratamart.plans.silver import create_silver_tables
from stratamart.plans.views import GoldTables, read_published_stores
from stratamart.sources.warehouse import BRONZE, SILVER, Warehouse


@dataclass(frozen=True)
class Layers:
    """Readers for the bronze, silver and gold layers.

    ``bronze`` and ``silver`` return a feed's DataFrame; silver excludes the load timestamp. ``run_time`` is used as
    the current time.
    """

    bronze: Callable[[Feed], DataFrame]
    silver: Callable[[Feed], DataFrame]
    run_time: datetime
    warehouse: Warehouse | None = None

    @classmethod
    def from_raw(cls, bronze: Callable[[Feed], DataFrame], run_time: datetime) -> Self:
        """Create layers from raw data. Silver is computed lazily, and only for the columns that are used."""
        read_bronze = cache(bronze)
        return cls(
            read_bronze,
            cache(lambda feed: clean_feed(feed, read_bronze(feed), run_time.date())),
            run_time,
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, run_time: datetime) -> Self:
        """Create layers from warehouse tables, conforming to each feed's schema even after a migration."""
        create_bronze_tables(warehouse)
        create_silver_tables(warehouse)
        return cls(
            lambda feed: warehouse.read(BRONZE, feed.name).select(*feed.columns),
            lambda feed: warehouse.read(SILVER, feed.name).to(
                StructType.fromDDL(to_ddl(feed.business_columns))
            ),
            run_time,
            warehouse,
        )

    @property
    def run_date(self) -> date:
        """The date part of ``run_time``."""
        return self.run_time.date()

    @cached_property
    def star(self) -> StarSchema:
        """The gold star schema, computed from silver."""
        return StarSchema(self.silver)

    def gold_stores(self) -> dict[str, GoldTables | StarSchema]:
        """Return the gold stores to check, by name: all published stores, or ``computed`` if there is no warehouse."""
        return (
            read_published_stores(self.warehouse)
            if self.warehouse
            else {"computed": self.star}
        )
