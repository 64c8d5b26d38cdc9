"""Tweet payloads to tweet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.sources.json_values import count_of

COUNTS = ["retweet_count", "reply_count", "like_count", "quote_count", "bookmark_count"]
TWEET_SCHEMA = ("struct<id: string, text: string, created_at: string, "
                f"public_metrics: struct<{', '.join(f'{name}: string' for name in COUNTS)}>, "
                "entities: struct<hashtags: array<struct<tag: string>>>, "
                "referenced_tweets: array<struct<type: string>>>")
#: Types of references and the kind of tweet that each makes.
REFERENCES = {"retweeted": "retweet", "quoted": "quote", "replied_to": "reply"}


def parse_tweets(payloads: DataFrame) -> DataFrame:
    """One row per tweet with an id. The first reference of a known type decides the kind of
    tweet; unknown ones are passed over."""
    kinds = F.create_map(*(F.lit(text) for pair in REFERENCES.items() for text in pair))
    found = F.filter(F.transform("tweet.referenced_tweets", lambda one: F.element_at(kinds, F.lower(one["type"]))),
                     lambda kind: kind.isNotNull())
    tags = F.filter(F.transform("tweet.entities.hashtags", lambda one: one["tag"]), lambda tag: tag != "")
    counts = [count_of(F.col(f"tweet.public_metrics.{name}")) for name in COUNTS]
    return (payloads.select(F.from_json("payload", TWEET_SCHEMA).alias("tweet"))
            .where(F.coalesce(F.col("tweet.id"), F.lit("")) != "")
            .select(F.col("tweet.id").alias("tweet_id"), F.try_to_timestamp("tweet.created_at").alias("tweeted_at"),
                    F.coalesce(F.get(found, F.lit(0)), F.lit("tweet")).alias("tweet_type"),
                    F.coalesce(tags, F.array().cast("array<string>")).alias("hashtags"),
                    sum(counts[1:], counts[0]).alias("total_engagement")))
