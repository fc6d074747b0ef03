"""Learn text-to-sentiment from labelled verbatims and label the others.

Verbatims whose sentiment is exactly a value of the sentiment scale are the
training set; those with a null or unknown sentiment get a predicted label.
The model is a Spark ML pipeline: word tokens (the same word pattern as the
word reports), hashed term frequencies, IDF weighting and a multinomial
naive Bayes classifier, all of which train in a fixed number of distributed
passes over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyscope.functions.expressions import WORD_PATTERN
from surveyscope.spec import SurveySpec


def labelled(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Verbatims whose sentiment is a known scale value (non-blank text)."""
    known = [s.value for s in spec.sentiments]
    return verbatims.where(F.col("sentiment").isin(*known) & (F.trim(F.col("text")) != ""))


def unlabelled(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Verbatims whose sentiment is missing or not a scale value."""
    known = [s.value for s in spec.sentiments]
    return verbatims.where(F.col("sentiment").isNull() | ~F.col("sentiment").isin(*known))


def sentiment_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Text features and classifier; expects a numeric ``label`` column to fit."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=smoothing),
    ])


def train_sentiment_model(verbatims: DataFrame, spec: SurveySpec) -> tuple[list[str], PipelineModel]:
    """Fit on the labelled verbatims; returns the class labels and the model."""
    train = labelled(verbatims, spec)
    indexer = StringIndexer(inputCol="sentiment", outputCol="label",
                            stringOrderType="alphabetAsc").fit(train)
    model = sentiment_pipeline().fit(indexer.transform(train))
    return list(indexer.labels), model


def predict_sentiment(labels: list[str], model: PipelineModel, verbatims: DataFrame) -> DataFrame:
    """Adds ``predicted_sentiment`` and ``confidence`` (the winning class probability)."""
    scored = model.transform(verbatims.withColumn("text", F.coalesce("text", F.lit(""))))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=labels)
    out = to_label.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def sentiment_model(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Label every verbatim whose sentiment is missing or unknown."""
    labels, model = train_sentiment_model(verbatims, spec)
    predicted = predict_sentiment(labels, model, unlabelled(verbatims, spec))
    return predicted.select(spec.id_column, "channel", "sentiment",
                            "predicted_sentiment", "confidence")
