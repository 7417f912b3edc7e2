"""Train a classifier on place names to suggest categories for places that the keyword rules label as other."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, trim, when

from citygrain.plans.places import OTHER_CATEGORY, load_places
from citygrain.runtime import materialize

# Feature hashing keeps the model size fixed regardless of the number of names.
NUM_HASH_FEATURES = 2**17
TEST_SPLIT_MODULUS = 5


def predict_categories(places: DataFrame) -> DataFrame:
    """Assign each named place a split (``data_role``) and predict its category from its name with naive Bayes.

    One in five labeled places is held out as ``test``, so model accuracy can be evaluated from the output.
    """
    split = (
        when(col("poi_category") == OTHER_CATEGORY, "unlabeled")
        .when(col("row_no") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    named_places = materialize(
        places.where(col("feature_name_norm") != "").select(
            "row_no",
            "poi_category",
            split.alias("data_role"),
            F.split(trim("feature_name_norm"), " ").alias("words"),
        )
    )
    features_df = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(named_places)
    train_df = features_df.where(col("data_role") == "train")
    categories = sorted(
        row.poi_category for row in train_df.select("poi_category").distinct().collect()
    )
    if not categories:
        return named_places.drop("words").withColumn(
            "predicted_category", lit(None).cast("string")
        )

    label = array_position(lit(categories), col("poi_category")) - 1
    predictions = (
        NaiveBayes().fit(train_df.withColumn("label", label)).transform(features_df)
    )
    category = lit(categories)[col("prediction").cast("int")]
    return predictions.select(
        "row_no", "poi_category", "data_role", category.alias("predicted_category")
    )


def poi_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named place's keyword-based category alongside the category predicted from its name."""
    return predict_categories(load_places(spark, data_dir))
