"""A sentiment classifier learned from the posts that the word lists can label."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import words
from postflow.plans.sentiment_jobs import sentiment_all_labels
from postflow.workspace import reliable_checkpoint

#: Words are hashed to this many features, so that the model has one size at any size of the data.
FEATURES = 1 << 16
HELD_OUT_FOLDS = 5


def with_mood(posts: DataFrame, learn_from: DataFrame) -> DataFrame:
    """``posts`` with ``p_positive`` and ``predicted``, judged by their ``text`` alone.

    ``learn_from`` has ``text`` and ``label``, of which ``positive`` and
    ``negative`` are learned. Without such a row every post gets 0.5, with one
    label alone that label.
    """
    known = learn_from.where(F.col("label").isin("positive", "negative"))
    known = known.select(words(F.col("text")).alias("_words"), (F.col("label") == "positive").cast("double").alias("_y"))
    rows = posts.withColumn("_words", words(F.coalesce("text", F.lit(""))))
    seen = [r[0] for r in known.select("_y").distinct().collect()]
    if len(seen) < 2:
        p = F.lit(seen[0] if seen else 0.5)
    else:
        steps = [HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES)]
        steps.append(LogisticRegression(featuresCol="_features", labelCol="_y", probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_class", regParam=1e-4, maxIter=50))
        rows = Pipeline(stages=steps).fit(known).transform(rows)
        p = F.get(vector_to_array("_p"), F.lit(1))
    judged = rows.select(*posts.columns, p.alias("p_positive"))
    return judged.withColumn("predicted", F.when(F.col("p_positive") >= 0.5, "positive").otherwise("negative"))


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mood for every English archived post, also those without any listed word.

    Posts whose id is divisible by five never influence the model, so that they show how good it is.
    """
    rows = sentiment_all_labels(spark, data_dir).withColumnRenamed("sentiment", "label")
    rows = reliable_checkpoint(rows)
    return with_mood(rows, rows.where(F.col("id") % HELD_OUT_FOLDS != 0)).select("id", "text", "label", "predicted", "p_positive")
