"""Unsupervised behaviour profiling: k-means on the rate features of connection records."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowguard.functions.costly import isolate_codegen
from flowguard.functions.literals import double_sql
from flowguard.functions.records import is_complete
from flowguard.models.base import ModelError, read_parameters
from flowguard.schema import RATES
from flowguard.sources.storage import cached, write_table

_MEANS_DDL = "cluster_no int, " + ", ".join(f"mean_{name} double" for name in RATES)


def cluster_records(
    records: DataFrame,
    means_path: str,
    num_clusters: int = 8,
    num_runs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Cluster the complete records, adding `cluster_no` and the `distance` to its centroid.

    k-means can converge to a poor local optimum, so the best of `num_runs` fits is kept. The
    centroids and cluster sizes are written to `means_path`.
    """
    points = records.filter(is_complete()).withColumn(
        "point", array_to_vector(F.array(*RATES))
    )
    with cached(points.select("point")) as train_df:
        if train_df.isEmpty():
            return records.limit(0).withColumns(
                {"cluster_no": F.lit(0), "distance": F.lit(0.0)}
            )
        kmeans = KMeans(
            k=num_clusters,
            featuresCol="point",
            predictionCol="cluster_no",
            maxIter=100,
            tol=1e-3,
            # The block solver fails if there are fewer initial centroids than clusters.
            solver="row",
        )
        models = (kmeans.setSeed(seed + run).fit(train_df) for run in range(num_runs))
        best_model = min(
            models,
            key=lambda model: (
                -_count_nonempty_clusters(model),
                model.summary.trainingCost,
            ),
        )
        if _count_nonempty_clusters(best_model) < num_clusters:
            # Duplicates of a few points dominated initialisation, so retry with more init steps.
            best_model = max(
                best_model,
                kmeans.setInitSteps(num_clusters).fit(train_df),
                key=_count_nonempty_clusters,
            )

    assigned_df = best_model.transform(points)
    centroids = assigned_df.groupBy("cluster_no").agg(
        F.count("*").alias("records"),
        *(F.avg(name).alias(f"mean_{name}") for name in RATES),
    )
    squared_dist = " + ".join(f"pow({name} - mean_{name}, 2)" for name in RATES)
    return assigned_df.join(
        F.broadcast(write_table(centroids, means_path)), "cluster_no"
    ).select(
        *records.columns,
        "cluster_no",
        F.expr(f"sqrt({squared_dist})").alias("distance"),
    )


def assign_clusters(records: DataFrame, means_path: str) -> DataFrame:
    """Assign complete records to the nearest saved centroid, adding `cluster_no` and `distance`."""
    centroids = read_parameters(records.sparkSession, means_path, _MEANS_DDL)
    if not centroids:
        raise ModelError(f"{means_path} holds no clusters")

    def build_candidate_sql(centroid: Row) -> str:
        squared_dist = " + ".join(
            f"pow({n} - {double_sql(centroid[f'mean_{n}'])}, 2)" for n in RATES
        )
        return f"struct(sqrt({squared_dist}) AS distance, {centroid.cluster_no} AS cluster_no)"

    nearest = isolate_codegen(
        F.expr(f"array_min(array({', '.join(map(build_candidate_sql, centroids))}))")
    )
    assigned_df = records.filter(is_complete()).withColumn("_nearest", nearest)
    return assigned_df.select(
        *records.columns, "_nearest.cluster_no", "_nearest.distance"
    )


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
