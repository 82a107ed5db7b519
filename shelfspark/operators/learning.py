"""Learned categorisation and text clustering of listings with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.taxonomy import category_expr

# Hashed feature space: large enough that word collisions are rare.
TEXT_FEATURES = 1 << 18


def _words(col) -> F.Column:
    """Lower-cased letter/digit words of a text column; NULL gives no words."""
    return F.filter(F.split(F.lower(F.coalesce(col, F.lit(""))), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def category_terms(name) -> F.Column:
    """Model terms of a product name: its words plus the name-rule category as a strong marker.

    The rule category is itself a function of the name; repeating its
    marker lets the model learn how the retailers' labels relate to the
    rule labels, while the words refine the cases the rules miss.
    Description words were tried and lowered held-out accuracy, so they
    are not used.
    """
    rule = F.concat(F.lit("rule:"), F.coalesce(category_expr(name), F.lit("none")))
    return F.concat(F.array(rule, rule, rule), _words(name))


def category_model(training: DataFrame, label: str = "category", smoothing: float = 1.0):
    """Fit a multinomial naive Bayes over hashed text terms; labels are case-sensitive strings.

    Training is two distributed aggregations (term counts per label); only
    the per-label term weights, bounded by labels times features, reach the
    driver.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=TEXT_FEATURES)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                    smoothing=smoothing, modelType="multinomial")
    pipeline = Pipeline(stages=[indexer, tf, nb])
    fitted = pipeline.fit(training.withColumn("_terms", category_terms(F.col("product_name"))))
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="_pred", outputCol="predicted", labels=labels)
    return fitted, back


def predict_category(model, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (one of the training labels) to rows that have a product_name."""
    fitted, back = model
    featured = rows.withColumn("_terms", category_terms(F.col("product_name")))
    tf, nb = fitted.stages[1], fitted.stages[2]
    scored = nb.transform(tf.transform(featured))
    return back.transform(scored).drop("_terms", "_features", "rawPrediction", "probability", "_pred")


def text_clusters(rows: DataFrame, k: int = 40, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Cluster rows by the TF-IDF of their product-name words with the brand's words removed.

    k-means runs as distributed passes; the driver holds only k centres.
    Adds ``cluster_id``.
    """
    brand_words = _words(F.col("brand_name"))
    terms = F.array_except(_words(F.col("product_name")), F.coalesce(brand_words, F.array().cast("array<string>")))
    featured = rows.withColumn("_terms", terms)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << 12),
        IDF(inputCol="_tf", outputCol="_features"),
        KMeans(featuresCol="_features", predictionCol="cluster_id", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(featured)
    return model.transform(featured).drop("_terms", "_tf", "_features")
