"""Full refresh entry point: loads CSV files into bronze and silver, publishes gold views and runs quality checks."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stratamart.plans.audit import new_load_id
from stratamart.plans.bronze import MAX_BAD_LINES, load_bronze
from stratamart.plans.layers import Layers
from stratamart.plans.silver import load_silver
from stratamart.plans.views import publish_views
from stratamart.quality.suites import run_all_checks
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed layers and their persisted quality check results."""

    layers: Layers
    check_results: DataFrame


def full_refresh(
    warehouse: Warehouse,
    landing: Landing,
    run_time: datetime,
    max_bad_lines: int | None = MAX_BAD_LINES,
    strict_dates: bool = False,
    load_id: str | None = None,
) -> RefreshResult:
    """Overwrite bronze and silver, publish the gold views and run the quality checks.

    Check violations do not fail the run. If a load step fails, the error is recorded in the audit table and raised,
    and nothing is published. Rerunning is always safe; pass the failed run's ``load_id`` to skip completed tables.
    """
    load_id = load_id or new_load_id()
    layers = Layers.from_warehouse(warehouse, run_time)
    load_bronze(warehouse, landing, max_bad_lines, load_id)
    load_silver(warehouse, layers.bronze, run_time, strict_dates, load_id)
    publish_views(warehouse)
    return RefreshResult(layers, run_all_checks(warehouse, layers))
