"""Cluster items into market segments with k-means on activity, price, price spread and lot size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
)

from lotwatch.distributed.hot_keys import handle_key_skew
from lotwatch.distributed.quantiles import nearest_rank, values_at_ranks
from lotwatch.operators.deals import genuine_deals
from lotwatch.session import reliable_checkpoint

FEATURES = ["deal_count", "mean_price", "price_spread", "mean_quantity"]

# A log feature with a standard deviation at or below this is constant apart from floating-point noise.
_EPSILON = 1e-12

# K-means is refitted with tighter tolerances until this fraction of items would not be reassigned.
MIN_CONVERGED_FRACTION = 0.98
_TOLERANCES = (0.02, 0.001, 0.0)


@handle_key_skew("item_url")
def item_profiles(deals: DataFrame, *, hot: bool) -> DataFrame:
    """Compute ``FEATURES`` for each item. Price spread is the ratio of the 90th to the 10th percentile price."""
    valid_deals = genuine_deals(deals)
    ranks = {"cheap": nearest_rank(0.1), "dear": nearest_rank(0.9)}
    means = valid_deals.groupBy("item_url").agg(
        avg("unit_price").alias("mean_price"), avg("quantity").alias("mean_quantity")
    )
    return (
        values_at_ranks(
            valid_deals,
            ["item_url"],
            "unit_price",
            ranks,
            size_as="deal_count",
            hot=hot,
        )
        .join(means, "item_url")
        .withColumn("price_spread", try_divide("dear", "cheap"))
        .select("item_url", *FEATURES)
    )


def item_market_segments(
    deals: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return item profiles with a zero-based ``segment``, assigned by clustering the standardised log features."""
    profiles = reliable_checkpoint(item_profiles(deals))
    log_features = [log(feature) for feature in FEATURES]
    means, stddevs = profiles.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if all(stddev is None or stddev <= _EPSILON for stddev in stddevs):
        return profiles.withColumn("segment", lit(0))

    def standardise(value: Column, mean: float, stddev: float) -> Column:
        return (value - mean) / stddev if stddev > _EPSILON else lit(0.0)

    points = profiles.withColumn(
        "features",
        array_to_vector(array(*map(standardise, log_features, means, stddevs))),
    )
    for tolerance in _TOLERANCES:
        model = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=300,
            tol=tolerance,
            predictionCol="segment",
        ).fit(points)
        if (
            _compute_converged_fraction(model.transform(points))
            >= MIN_CONVERGED_FRACTION
        ):
            break
    return model.transform(points).drop("features")


def _compute_converged_fraction(assignments: DataFrame) -> float:
    """Return the fraction of items whose nearest recomputed centroid belongs to their assigned segment."""
    coordinates = [vector_to_array("features")[index] for index in range(len(FEATURES))]
    distances = [
        struct(
            sum(
                (value - mean) ** 2
                for value, mean in zip(coordinates, centroid, strict=True)
            ),
            lit(segment).alias("segment"),
        )
        for segment, *centroid in assignments.groupBy("segment")
        .agg(*map(avg, coordinates))
        .collect()
    ]
    nearest_segment = array_min(array(*distances))["segment"]
    return assignments.agg(
        avg((nearest_segment == col("segment")).cast("int"))
    ).first()[0]
