"""K-means on standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from tracktally.sources.scratch import materialize

# K-means converges to a local optimum, so fit with multiple seeds and keep the best model.
_NUM_INITIALISATIONS = 2


def assign_clusters(
    df: DataFrame, features: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's cluster ID, from 0 to ``k - 1``.

    Features are scaled to zero mean and unit variance so that they carry equal weight. Cluster IDs
    are ordered by the mean of the first feature, so they keep their meaning across runs.
    """
    # Initial centroids are sampled by row position, so sort for reproducibility.
    df = materialize(df.sortWithinPartitions(*df.columns))
    points = df.withColumn(
        "features", array_to_vector(array(*_standardised(df, features)))
    )
    if len(df.take(2)) < 2:
        return df.withColumn(output_col, lit(0))
    models = [
        KMeans(
            k=k, seed=seed, initSteps=4, maxIter=50, tol=1e-2, predictionCol=output_col
        ).fit(points)
        for seed in range(_NUM_INITIALISATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(points)
        .withColumn(output_col, cluster_ids[col(output_col)])
        .drop("features")
    )


def _standardised(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Return the features as z-scores, using 0 for constant features."""
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
