"""Time-based train/test split and storage of model evaluation metrics."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from stratamart.functions.dates import shift_month
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import MODELS, Warehouse


@dataclass(frozen=True)
class Holdout:
    """A holdout period: models train on orders before ``start`` and are evaluated on the next ``months`` months."""

    start: date
    months: int = 6

    @classmethod
    def ending_on(cls, run_date: date, months: int = 6) -> Self:
        """Create a holdout covering the last ``months`` complete months before ``run_date``."""
        return cls(shift_month(run_date, -months), months)

    @property
    def end(self) -> date:
        """The first day after the test period."""
        return shift_month(self.start, self.months)


def store_metrics(
    warehouse: Warehouse, model_name: str, **figures: float | None
) -> None:
    """Overwrite the table ``<model_name>_figures`` with one row per metric. Undefined metrics are stored as null."""
    rows = [
        (name, None if value is None else float(value))
        for name, value in figures.items()
    ]
    metrics_df = create_literal_df(warehouse.spark, rows, "figure string, value double")
    warehouse.store(MODELS, f"{model_name}_figures", metrics_df.coalesce(1))
