"""K-means customer clustering on recency, frequency and spend, as an alternative to the fixed RFM labels."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions import periods
from tallymart.operators.lineage import materialize
from tallymart.plans.rfm import MEASURES, dated_rfm_measures
from tallymart.sources.literals import create_literal_df
from tallymart.sources.schemas import CUSTOMERS, SALES
from tallymart.sources.warehouse import Warehouse

CLUSTER_MODEL = "cluster_model"
MAX_ATTEMPTS = 10

_SCHEMA = "means array<double>, deviations array<double>, centres array<array<double>>"


@dataclass(frozen=True)
class ClusterModel:
    """Scaling parameters for the log-transformed RFM measures, and scaled centroids sorted by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return a customer's standardised feature array; features that were constant in training are 0."""
        scaling = zip(MEASURES, self.means, self.deviations, strict=True)
        return F.array(
            *[
                (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
                for name, mean, stddev in scaling
            ]
        )

    def assign(self, measures: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as `cluster`, including for customers not seen in training."""
        distance_exprs = [
            " + ".join(
                f"pow(_point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centroid)
            )
            for centroid in self.centres
        ]
        return (
            measures.withColumn("_point", self.point())
            .withColumn(
                "_distances",
                F.array(*map(F.expr, distance_exprs)).cast("array<double>"),
            )
            .withColumn(
                "cluster",
                F.expr("int(array_position(_distances, array_min(_distances))) - 1"),
            )
            .drop("_point", "_distances")
        )

    def save(self, folder: Warehouse) -> None:
        folder.write(
            CLUSTER_MODEL, create_literal_df(folder.spark, [astuple(self)], _SCHEMA)
        )

    @classmethod
    def load(cls, folder: Warehouse) -> ClusterModel:
        return cls(*folder.read_as(CLUSTER_MODEL, StructType.fromDDL(_SCHEMA)).first())


def train_cluster_model(measures: DataFrame, clusters: int = 6) -> ClusterModel:
    """Fit k-means on the log-transformed, standardised measures.

    Poor initialisation can leave a cluster empty, so fitting is retried with a new seed and more init steps.
    """
    log_measures = [_log_transform(name) for name in MEASURES]
    means, stddevs = measures.agg(
        F.array(*[F.coalesce(F.avg(value), F.lit(0.0)) for value in log_measures]),
        F.array(
            *[
                F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
                for value in log_measures
            ]
        ),
    ).first()
    points = measures.select(ClusterModel(means, stddevs, []).point().alias("point"))

    def build_model(centroids: list[list[float]]) -> ClusterModel:
        return ClusterModel(
            means, stddevs, sorted(centroids, key=lambda centroid: centroid[::-1])
        )

    distinct_points = [row.point for row in points.distinct().take(clusters + 1)]
    if len(distinct_points) <= clusters:
        return build_model(distinct_points)
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=clusters, seed=attempt, initSteps=2 + attempt, maxIter=100, tol=0.015
        )
        kmeans_model = kmeans.fit(
            points.select(array_to_vector("point").alias("features"))
        )
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) == clusters:
            return build_model(
                [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts"
    )


def customer_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    clusters: int = 6,
    as_of: date = periods.REPORTING_DATE,
    train: bool = True,
) -> DataFrame:
    """Train and save a clustering model on recency, frequency and spend, and assign every customer to a cluster.

    If `train` is false, uses the existing model in the output folder.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "clusters")
    measures = materialize(
        dated_rfm_measures(warehouse.read(SALES), warehouse.read(CUSTOMERS), as_of)
    )
    if train:
        train_cluster_model(measures, clusters).save(target)
    return ClusterModel.load(target).assign(measures)


def _log_transform(measure: str) -> Column:
    return F.expr(f"log1p(greatest({measure}, 0))")
