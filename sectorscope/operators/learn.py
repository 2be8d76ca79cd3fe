"""Headline classifiers learnt from the recorded labels (Spark ML), replacing the hosted model.

Features are word unigrams and bigrams of the normalised title, hashed; a multinomial naive
Bayes model predicts the event type and a logistic regression the relevance. Training and
prediction are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_FEATURES = 1 << 18


def _features() -> list:
    return [
        RegexTokenizer(inputCol="title", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=N_FEATURES),
    ]


def held_out(batch_id) -> F.Column:
    """Batches whose id ends in 0 are held out for evaluation."""
    return F.pmod(batch_id, F.lit(10)) == 0


def training_rows(labels: DataFrame) -> DataFrame:
    return labels.where(~F.col("label_fallback") & ~held_out(F.col("batch_id")))


def learn_event_type(labels: DataFrame):
    train = training_rows(labels).where(F.col("relevante")).select("title", "tipo")
    indexer = StringIndexer(inputCol="tipo", outputCol="label")
    model = Pipeline(stages=[indexer, *_features(), NaiveBayes(smoothing=0.5, modelType="multinomial")]).fit(train)
    return model, model.stages[0].labels


def predict_event_type(model_and_labels, titles: DataFrame) -> DataFrame:
    model, classes = model_and_labels
    pred = model.transform(titles)
    names = F.array(*[F.lit(c) for c in classes])
    return pred.select("title", F.element_at(names, F.col("prediction").cast("int") + 1).alias("tipo"))


def learn_relevance(labels: DataFrame):
    train = training_rows(labels).select("title", F.col("relevante").cast("double").alias("label"))
    return Pipeline(stages=[*_features(), LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)


def predict_relevance(model, titles: DataFrame) -> DataFrame:
    return model.transform(titles).select("title", (F.col("prediction") > 0.5).alias("relevante"))
