"""Cluster accounts by spending behaviour, so that fraud can be compared among similar accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillwatch.analytics import measures
from tillwatch.functions.numbers import ratio
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.ml.layout import repartition_deterministically
from tillwatch.ml.splits import SEED
from tillwatch.scratch import materialize

_MAX_ITERATIONS = 30
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def segment_accounts(transactions: DataFrame, num_segments: int = 8) -> DataFrame:
    """Return each account's spending metrics and k-means ``segment``. Labels are not used for clustering.

    The features are log payment count, log mean amount and purchase share, each standardized to zero mean and unit
    variance.
    """
    accounts_df = materialize(
        transactions.filter(is_payment() & all_not_null("account_number"))
        .groupBy("account_number")
        .agg(
            measures.txn_count(),
            ratio(F.sum("amount"), count("*")).alias("mean_amount"),
            ratio(count_if(col("transaction_type") == "purchase"), count("*")).alias(
                "purchase_share"
            ),
            measures.fraud_count(),
        )
    )
    features = [log("txn_count"), log("mean_amount"), col("purchase_share")]
    stats = accounts_df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return accounts_df.withColumn("segment", lit(0))
    features_df = accounts_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=num_segments, maxIter=_MAX_ITERATIONS, seed=SEED, predictionCol="segment"
    )
    return (
        k_means.fit(repartition_deterministically(features_df, ["account_number"]))
        .transform(features_df)
        .drop("features")
    )
