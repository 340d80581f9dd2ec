"""Tests for ranking multiple models on the same dataset."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ebbline.models.selection import rank_models


def test_features_are_computed_once_for_all_models(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def build_features(row_id):
        udf_calls.add(1)
        return [float(row_id)]

    labels_df = spark.range(20, numPartitions=2).selectExpr(
        "id", "int(id >= 10) AS churn"
    )
    train_df = labels_df.withColumn(
        "features", array_to_vector(F.expr("array(double(id))"))
    )
    depths = {"constant": 0, "stump": 1, "deeper": 2}
    models = {
        name: DecisionTreeClassifier(labelCol="churn", maxDepth=depth).fit(train_df)
        for name, depth in depths.items()
    }

    ranking = rank_models(
        models, labels_df.withColumn("features", array_to_vector(build_features("id")))
    )

    ranks = sorted(
        ranking.select("rank_no", "model_name", "roc_auc", "cases").collect()
    )
    assert ranks == [
        (1, "stump", 1.0, 20),
        (2, "deeper", 1.0, 20),
        (3, "constant", 0.5, 20),
    ]
    assert udf_calls.value == 20
