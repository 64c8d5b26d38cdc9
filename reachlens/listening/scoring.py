"""Sentiment and tags for mentions, learned from those that people or earlier runs labelled.

Words are hashed to features and weighed by a logistic regression that Spark fits over all
labelled mentions. The same classifier, fitted to tags instead of labels, suggests a tag.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.listening.reports import MENTION_KEYS, latest_mentions

SENTIMENTS = ["positive", "negative", "neutral"]


def fit(labelled: DataFrame, features: int = 1 << 14, iterations: int = 30) -> PipelineModel | str | None:
    """A classifier of ``post_text`` by ``label``, or the label itself if there is only one."""
    labels = [row.label for row in labelled.select("label").distinct().limit(2).collect()]
    if len(labels) < 2:
        return labels[0] if labels else None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="post_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
        StringIndexer(inputCol="label", outputCol="index"),
        LogisticRegression(labelCol="index", maxIter=iterations, regParam=0.02)]).fit(labelled)


def predicted(model: PipelineModel | str | None, texts: DataFrame) -> DataFrame:
    """``texts`` with ``chances``, the probability of every label."""
    if not isinstance(model, PipelineModel):
        chances = F.create_map(F.lit(model), F.lit(1.0)) if model else F.create_map().cast("map<string,double>")
        return texts.withColumn("chances", chances)
    names = F.array(*map(F.lit, model.stages[2].labels))
    scored = PipelineModel([model.stages[0], model.stages[1], model.stages[3]]).transform(texts)
    return scored.select(*texts.columns, F.map_from_arrays(names, vector_to_array("probability")).alias("chances"))


def likeliest(chances: Column) -> Column:
    """The label with the highest probability, null if there is none; ties go to the first by name."""
    ranked = F.array_sort(F.transform(F.map_entries(chances), lambda one: F.struct((-one["value"]).alias("p"), one["key"].alias("key"))))
    return F.get(ranked, F.lit(0))["key"]


def labelled_mentions(stored: DataFrame) -> DataFrame:
    """(post_text, label) of mentions whose newest version has a sentiment; what a user set counts first."""
    label = F.lower(F.coalesce(F.nullif("sentiment_override", F.lit("")), F.col("sentiment_label")))
    return (latest_mentions(stored).where(F.trim("post_text") != "")
            .select("post_text", label.alias("label")).where(F.col("label").isin(SENTIMENTS)))


def tagged_mentions(stored: DataFrame, most: int = 50) -> DataFrame:
    """(post_text, label) for each of the ``most`` frequent tags of every tagged mention."""
    rows = (latest_mentions(stored).where(F.trim("post_text") != "")
            .select("post_text", F.explode("ai_tags").alias("label")).where("label <> ''"))
    frequent = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(most)
    return rows.join(frequent, "label", "left_semi")


def score_mentions(stored: DataFrame, waiting: DataFrame) -> DataFrame:
    """Scores of the ``waiting`` mentions: sentiment_label, sentiment_score and ai_tags.

    The score is the chance of positive less that of negative. Without any labelled mention
    the label is neutral; without any tagged one there are no tags."""
    rows = waiting.select(*MENTION_KEYS, "post_text")
    rows = predicted(fit(labelled_mentions(stored)), rows).withColumnRenamed("chances", "sentiment")
    rows = predicted(fit(tagged_mentions(stored)), rows)
    chance = {name: F.coalesce(F.try_element_at("sentiment", F.lit(name)), F.lit(0.0)) for name in SENTIMENTS}
    tag = likeliest(F.col("chances"))
    return rows.select(*MENTION_KEYS, F.coalesce(likeliest(F.col("sentiment")), F.lit("neutral")).alias("sentiment_label"),
                       (chance["positive"] - chance["negative"]).alias("sentiment_score"),
                       F.when(tag.isNotNull(), F.array(tag)).otherwise(F.array().cast("array<string>")).alias("ai_tags"))
