"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.session import run_concurrently
from stratamart.sources.scratch import checkpoint, observe_metrics, create_literal_df
from stratamart.sources.warehouse import MODELS, Warehouse

RFM_COLUMNS = ("recency_days", "order_count", "total_sales")
MODEL_TABLE = "customer_segments"
_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)
_LOG_FEATURE_EXPRS = [f"log1p(greatest({column}, 0))" for column in RFM_COLUMNS]


@dataclass(frozen=True)
class SegmentModel:
    """Standardisation parameters for the log-transformed RFM features, and the cluster centres in that space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        """Load the model stored by :meth:`save`."""
        return cls(
            *warehouse.spark.read.parquet(warehouse.path(MODELS, MODEL_TABLE)).first()
        )

    def save(self, warehouse: Warehouse) -> None:
        """Store the model as a single-row table."""
        row = (self.means, self.scales, self.centres)
        warehouse.store(
            MODELS,
            MODEL_TABLE,
            create_literal_df(warehouse.spark, [row], _MODEL_SCHEMA),
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each customer's nearest cluster centre."""
        feature_exprs = _standardise_features(self.means, self.scales)
        distances = (
            " + ".join(
                f"pow({feature} - ({coordinate}D), 2)"
                for feature, coordinate in zip(feature_exprs, centre, strict=True)
            )
            for centre in self.centres
        )
        candidates = (
            f"struct({distance} AS distance, {segment} AS id)"
            for segment, distance in enumerate(distances)
        )
        return customers.selectExpr(
            "*", f"array_min(array({', '.join(candidates)})).id AS segment"
        )


def segment_customers(
    warehouse: Warehouse, rfm_df: DataFrame, segments: int = 5, restarts: int = 6
) -> DataFrame:
    """Fit k-means on the RFM features, store the best model across restarts, and assign each customer a segment."""
    rfm_df, observation = observe_metrics(
        rfm_df,
        **{
            f"mean_{index}": F.expr(f"zeroifnull(avg({expr}))")
            for index, expr in enumerate(_LOG_FEATURE_EXPRS)
        },
        **{
            f"scale_{index}": F.expr(
                f"if(min({expr}) < max({expr}), try_divide(1, stddev_pop({expr})), 0)"
            )
            for index, expr in enumerate(_LOG_FEATURE_EXPRS)
        },
    )
    rfm_df = checkpoint(rfm_df)
    metrics = observation.get
    means, scales = (
        [metrics[f"{stat}_{index}"] for index in range(len(RFM_COLUMNS))]
        for stat in ("mean", "scale")
    )
    points = _weighted_points(rfm_df, _standardise_features(means, scales))
    model = SegmentModel(means, scales, _find_best_centres(points, segments, restarts))
    model.save(warehouse)
    return model.assign(rfm_df)


def _standardise_features(means: list[float], scales: list[float]) -> list[str]:
    return [
        f"({expr} - {mean}D) * {scale}D"
        for expr, mean, scale in zip(_LOG_FEATURE_EXPRS, means, scales, strict=True)
    ]


def _weighted_points(rfm_df: DataFrame, feature_exprs: list[str]) -> DataFrame:
    """Return the distinct feature vectors, each weighted by its customer count."""
    points = rfm_df.groupBy(F.expr(f"array({', '.join(feature_exprs)}) AS point")).agg(
        F.expr("count(*) AS weight")
    )
    return checkpoint(
        points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    )


def _find_best_centres(
    points: DataFrame, segments: int, restarts: int
) -> list[list[float]]:
    sample = points.head(segments + 1)
    if len(sample) <= segments:
        return sorted(point.features.toArray().tolist() for point in sample) or [
            [0.0] * len(RFM_COLUMNS)
        ]
    _, centres = min(
        run_concurrently(
            points.sparkSession,
            *(partial(_fit_kmeans, points, segments, seed) for seed in range(restarts)),
        )
    )
    return centres


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, list[list[float]]]:
    model = KMeans(
        k=segments, weightCol="weight", seed=seed, maxIter=100, tol=0.01, solver="row"
    ).fit(points)
    return model.summary.trainingCost, sorted(
        centre.tolist() for centre in model.clusterCenters()
    )
