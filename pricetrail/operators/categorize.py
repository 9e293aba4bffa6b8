"""Product category of each item, learned from titles.

The stored category is the feed an offer came from, so one product can sit in
several categories. Items filed under exactly one feed category are the
training examples: their titles are tokenized, Portuguese stop words dropped,
terms hashed into a fixed-width vector and a multinomial Naive Bayes model fit
on them (Spark ML, trained by distributed aggregation). Every item is then
scored. The model holds `num_features x classes` weights whatever the data size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.common import broadcast_if_small

NUM_FEATURES = 1 << 18
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def item_titles(history: DataFrame) -> DataFrame:
    """One row per item: a representative title and the sorted feed categories it appears under."""
    return history.groupBy("item_id").agg(
        F.min("title").alias("title"),
        F.array_sort(F.collect_set("category")).alias("feed_categories"),
    )


def training_items(items: DataFrame) -> DataFrame:
    """Items filed under exactly one feed category, labelled with it."""
    return items.where(F.size("feed_categories") == 1).withColumn("label_category", F.col("feed_categories")[0])


def category_pipeline(smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> Pipeline:
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_category", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="title", outputCol="tokens", pattern=TOKEN_PATTERN, toLowercase=True),
            StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=stop_words),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=smoothing),
        ]
    )


def fit_category_model(training: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    return category_pipeline(smoothing).fit(training)


def predict_categories(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Predicted category id and confidence for each item."""
    labels = model.stages[0].labels
    scored = model.transform(items.withColumn("label_category", F.lit(None).cast("string")))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    out = to_name.transform(scored)
    return out.select(
        "item_id",
        "title",
        "feed_categories",
        "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def infer_product_category(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Per item: title, feed categories, predicted product category with its name and confidence."""
    items = item_titles(history)
    model = fit_category_model(training_items(items))
    predicted = predict_categories(model, items)
    names = categories.select(F.col("category").alias("predicted_category"), F.col("category_name").alias("predicted_category_name"))
    return predicted.join(broadcast_if_small(names.dropDuplicates(["predicted_category"])), "predicted_category", "left").select(
        "item_id",
        "title",
        "feed_categories",
        "predicted_category",
        F.coalesce("predicted_category_name", "predicted_category").alias("predicted_category_name"),
        "confidence",
    )


def holdout_accuracy(history: DataFrame, test_share: float = 0.25, seed: int = 7) -> float:
    """Accuracy on single-category items held out of training (split by item id hash)."""
    items = training_items(item_titles(history))
    bucket = F.abs(F.xxhash64("item_id", F.lit(seed))) % 1000
    test = items.where(bucket < int(test_share * 1000))
    train = items.where(bucket >= int(test_share * 1000))
    model = fit_category_model(train)
    pred = predict_categories(model, test.drop("label_category")).join(
        test.select("item_id", "label_category"), "item_id"
    )
    row = pred.agg(F.avg((F.col("predicted_category") == F.col("label_category")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0
