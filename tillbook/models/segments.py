"""Customer segmentation using k-means on recency, frequency and monetary value (RFM).

Centroids are initialized deterministically and updated with exact decimal sums, so the segments
do not depend on row order or partitioning.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tillbook.functions.columns import derive
from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.running import resolve_output_folder
from tillbook.plans.cleaning import read_report_lines
from tillbook.plans.customers import compute_rfm_metrics
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import VersionStore, resolve_current_version

NUM_SEGMENTS = 5
INIT_SAMPLE_SIZE = 20_000

_RFM_COLUMNS = ("recency_days", "invoice_count", "completed_sales_amount")
_NUM_INITIALIZATIONS = 8
_MAX_ITERATIONS = 100
# Training stops when no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3
_MODEL_FILE = "segments.json"


def _exact_mean(expr: str) -> str:
    return f"double(sum(CAST({expr} AS decimal(22,12)))) / count(*)"


@dataclass(frozen=True)
class Segments:
    """Standardization parameters for the log RFM metrics, and centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def coordinates(self) -> list[str]:
        return [
            f"(log1p({column}) - {mean}D) / {stddev}D" if stddev else "0D"
            for column, mean, stddev in zip(_RFM_COLUMNS, self.means, self.deviations)
        ]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as ``segment``, even for customers unseen in training."""
        distances = (
            " + ".join(
                f"pow({x} - {c}D, 2)" for x, c in zip(self.coordinates(), centroid)
            )
            for centroid in self.centres
        )
        candidates = ", ".join(
            f"({distance}, {i})" for i, distance in enumerate(distances)
        )
        return derive(rfm_df, segment=f"array_min(array({candidates})).col2")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        model_json = json.dumps(asdict(self))
        VersionStore(Location(spark, model_dir)).add(
            lambda version_dir: (version_dir / _MODEL_FILE).create(model_json)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segments":
        return cls(
            **json.loads(
                (
                    resolve_current_version(Location(spark, model_dir)) / _MODEL_FILE
                ).read_text()
            )
        )


def _initialize_centroids(points: numpy.ndarray, num_segments: int) -> numpy.ndarray:
    """Return the centroids with the lowest inertia over several k-means++ runs on a sample.

    Returns fewer than ``num_segments`` centroids if the sample has too few distinct points.
    """
    rng = numpy.random.default_rng(0)

    def squared_distances(centroids: numpy.ndarray) -> numpy.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> numpy.ndarray:
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < num_segments
            and (weights := squared_distances(centroids).min(axis=1)).any()
        ):
            centroids = numpy.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels = None
        while not numpy.array_equal(
            labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            for segment in numpy.unique(labels):
                centroids[segment] = points[labels == segment].mean(axis=0)
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_INITIALIZATIONS)),
        key=lambda c: squared_distances(c).min(1).sum(),
    )


def train_segment_model(
    rfm_df: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed_customers: int = INIT_SAMPLE_SIZE,
) -> Segments | None:
    """Fit the scaling and centroids to ``compute_rfm_metrics`` output; return None if it is empty.

    Centroids are initialized from the ``seed_customers`` customers with the lowest ID hashes. Each
    iteration then updates them to their cluster means over the full dataset.
    """
    moments = (
        _exact_mean(f"pow(log1p({name}), {power})")
        for power in (1, 2)
        for name in _RFM_COLUMNS
    )
    if rfm_df.isEmpty():
        return None
    means, mean_squares = numpy.reshape(rfm_df.selectExpr(*moments).first(), (2, -1))
    stddevs = numpy.sqrt(numpy.round(mean_squares - means**2, 9).clip(0))
    model = Segments(means.tolist(), stddevs.tolist(), [])
    sample_df = rfm_df.orderBy(xxhash64("customer_id"), "customer_id").limit(
        seed_customers
    )
    points = numpy.array(sample_df.selectExpr(*model.coordinates()).collect())
    centroids = _initialize_centroids(points, num_segments)
    for _ in range(_MAX_ITERATIONS):
        model = replace(model, centres=centroids.tolist())
        mean_exprs = (
            F.expr(_exact_mean(coordinate)) for coordinate in model.coordinates()
        )
        for segment, *centroid in (
            model.assign(rfm_df).groupBy("segment").agg(*mean_exprs).collect()
        ):
            centroids[segment] = centroid
        if numpy.abs(centroids - model.centres).max() <= _CONVERGENCE_TOLERANCE:
            break
    return model


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments, save the model and return each customer's segment."""
    rfm_df = materialize(
        cast_decimals_to_double(compute_rfm_metrics(read_report_lines(spark, data_dir)))
    )
    model = train_segment_model(rfm_df)
    if model is None:
        return derive(rfm_df, segment="0")
    model.save(spark, f"{resolve_output_folder(spark, output)}/customer_segments/model")
    return model.assign(rfm_df)
