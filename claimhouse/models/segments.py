"""Customer segmentation by age, tenure and credit score."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, struct

from claimhouse.session import materialize_with_metric

FEATURE_COLUMNS = ["age_days", "tenure_days", "credit_score"]


def segment_customers(
    customers: DataFrame, as_of: date, model_path: str, num_segments: int = 4
) -> DataFrame:
    """Cluster customers with k-means and save the fitted pipeline to `model_path`, which must not exist yet.

    Customers with a missing feature are excluded. With fewer than two distinct feature vectors, no model is
    fitted or saved and every customer is assigned to segment 0.
    """
    features_df = customers.select(
        "customer_id",
        datediff(lit(as_of), "date_of_birth").alias("age_days"),
        datediff(lit(as_of), "customer_since").alias("tenure_days"),
        "credit_score",
    )
    features = struct(FEATURE_COLUMNS)
    features_df, has_variance = materialize_with_metric(
        features_df.dropna(), "customer_measures", F.min(features) != F.max(features)
    )
    if not has_variance:
        return features_df.withColumn("segment", lit(0))

    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=0, maxIter=100, tol=5e-3, predictionCol="segment"),
    ]
    Pipeline(stages=stages).fit(features_df).save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(features_df)
        .select("customer_id", *FEATURE_COLUMNS, "segment")
    )
