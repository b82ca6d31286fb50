"""Product segmentation using k-means on rating, reviews, price and demand."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    least,
    lit,
    log1p,
    sqrt,
    struct,
)

from shelfwise.ml.features import standardise_columns
from shelfwise.ml.splits import SEED
from shelfwise.ml.weighting import WEIGHT, merge_equal
from shelfwise.sources.scratch import checkpoint
from shelfwise.sources.tables import create_literal_df

DEFAULT_NUM_SEGMENTS = 7
CLUSTERING_FEATURES = ("stars", "reviews", "price", "bought_in_last_month")

# Clustering has converged when at most this fraction of products would be reassigned.
CONVERGENCE_TOLERANCE = 0.005
MAX_REFINEMENT_ITERATIONS = 200

# Squared distances this small are floating-point error from averaging identical points.
_SQUARED_DISTANCE_EPSILON = 1e-18

type Point = Sequence[float]


@dataclass(frozen=True)
class Segmentation:
    """Each product's segment and distance to its centroid, and each segment's size and centroid."""

    members: DataFrame
    centres: DataFrame


def segment_products(
    products: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> Segmentation:
    """Cluster the products whose four clustering features are non-null and non-negative.

    Reviews, price and demand are long-tailed, so they are log-transformed; all features are
    standardised. Products with identical features are merged into one weighted point for the many
    k-means iterations.
    """
    spark = products.sparkSession
    valid_df = products.dropna(subset=CLUSTERING_FEATURES).filter(
        least(*CLUSTERING_FEATURES) >= 0
    )
    features = {
        name: col(name) if name == "stars" else log1p(name)
        for name in CLUSTERING_FEATURES
    }
    scaled_features = standardise_columns(valid_df, features)

    # Initial centroids are sampled by row position, so sort the points for reproducibility.
    deduplicated = merge_equal(
        valid_df.select(*CLUSTERING_FEATURES)
    ).sortWithinPartitions(*CLUSTERING_FEATURES)
    points = checkpoint(deduplicated.withColumns(scaled_features))
    centroids, clusters = refine_centroids(
        points, _fit_initial_centroids(points, num_segments), num_segments
    )

    segment_mean = get(_points_to_literal([mean for _, mean in clusters]), "segment")
    assigned = valid_df.withColumns(scaled_features).withColumn(
        "segment", _nearest_centroid_index(centroids)
    )
    members = assigned.withColumn("mean", segment_mean)
    distance = sqrt(
        _squared_distance([get("mean", i) for i in range(len(CLUSTERING_FEATURES))])
    )
    centroid_rows = [
        (segment, size, *mean) for segment, (size, mean) in enumerate(clusters)
    ]
    schema = {
        "segment": "int",
        "product_count": "bigint",
        **dict.fromkeys(CLUSTERING_FEATURES, "double"),
    }
    return Segmentation(
        members.select("asin", "segment", distance.alias("distance")),
        create_literal_df(spark, centroid_rows, schema),
    )


def refine_centroids(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> tuple[list[Point], list[tuple[int, Point]]]:
    """Refine ``centroids`` until assignments converge, adding any missing segments.

    Spark's k-means stops based on centroid movement and may return fewer clusters than requested.
    Each iteration here measures the fraction of points that would be reassigned, and seeds a missing
    cluster at the point farthest from its nearest mean. Returns the centroids used for assignment,
    and each cluster's size and mean.
    """
    mean_point = array(*[_weighted_mean(col(name)) for name in CLUSTERING_FEATURES])
    for _ in range(MAX_REFINEMENT_ITERATIONS):
        assigned = points.withColumn("segment", _nearest_centroid_index(centroids))
        summary = assigned.groupBy("segment").agg(F.sum(WEIGHT), mean_point)
        clusters = [(size, mean) for _, size, mean in sorted(summary.collect())]
        if not clusters:
            return centroids, []
        means = [mean for _, mean in clusters]
        nearest_sq_distance = array_min(_squared_distances(means))
        reassigned_fraction, (max_sq_distance, farthest_point) = assigned.agg(
            _weighted_mean(
                (_nearest_centroid_index(means) != col("segment")).cast("int")
            ),
            F.max(struct(nearest_sq_distance, array(*CLUSTERING_FEATURES))),
        ).first()
        if len(means) < num_segments and max_sq_distance > _SQUARED_DISTANCE_EPSILON:
            centroids = [*means, farthest_point]
        elif reassigned_fraction > CONVERGENCE_TOLERANCE or len(means) < len(centroids):
            centroids = means
        else:
            return centroids, clusters
    raise RuntimeError(
        f"The segments did not settle in {MAX_REFINEMENT_ITERATIONS} steps"
    )


def _fit_initial_centroids(points: DataFrame, num_segments: int) -> list[Point]:
    """Fit initial centroids. Spark's k-means fails unless it can sample ``k`` distinct points."""
    k = points.limit(num_segments).count()
    if k < 2:
        return [[0.0] * len(CLUSTERING_FEATURES)]
    k_means = KMeans(
        k=k, initMode="random", seed=SEED, maxIter=50, tol=0.01, weightCol=WEIGHT
    )
    model = k_means.fit(
        points.withColumn("features", array_to_vector(array(*CLUSTERING_FEATURES)))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col(WEIGHT)) / F.sum(WEIGHT)


def _nearest_centroid_index(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: Sequence[Point]) -> Column:
    return array(*map(_squared_distance, centroids))


def _squared_distance(centre: Sequence[Column | float]) -> Column:
    return sum(
        (col(name) - value) ** 2 for name, value in zip(CLUSTERING_FEATURES, centre)
    )


def _points_to_literal(points: Sequence[Point]) -> Column:
    return lit([list(point) for point in points]).cast("array<array<double>>")
