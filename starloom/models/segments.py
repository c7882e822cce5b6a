"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import revenue_cents
from starloom.sources.scratch import materialize

RFM_FEATURES = ["orders", "revenue_cents", "recency_days"]


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue and recency as of the latest order overall."""
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.expr("count(*) AS orders"),
            F.sum(revenue_cents()).alias("revenue_cents"),
            F.expr("unix_date(max(order_date)) AS last_day"),
        )
    )
    latest_day = customers.selectExpr("coalesce(max(last_day), 0)").first()[0]
    return customers.selectExpr("*", f"{latest_day} - last_day AS recency_days").drop(
        "last_day"
    )


def segment(customers: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add ``segment``, numbered from 0 in ascending order of spend.

    The features are log-transformed and standardised, so that none dominates the distance.
    """
    logs = [f"ln(1D + greatest({name}, 0))" for name in RFM_FEATURES]
    moments = [
        f"array(avg({x}), if(min({x}) = max({x}), 0, 1 / stddev_pop({x})))"
        for x in logs
    ]
    count, *scales = customers.selectExpr("count(*)", *moments).first()
    if not count:
        return customers.withColumn("segment", F.lit(0))
    scaled_sql = ", ".join(
        f"({x} - {mean}D) * {scale}D" for x, (mean, scale) in zip(logs, scales)
    )
    features = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_sql})"))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=20, tol=0.02).fit(features)
    spend = [
        centroid[RFM_FEATURES.index("revenue_cents")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=spend.__getitem__)
    label = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, label.cast("int").alias("segment")
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted back to orders, cents and days."""
    centroid = [
        F.expr(f"expm1(avg(ln(1D + greatest({name}, 0)))) AS {name}")
        for name in RFM_FEATURES
    ]
    return segmented.groupBy("segment").agg(F.expr("count(*) AS customers"), *centroid)
