"""TikTok and Twitter reports.

Both platforms store append-only snapshots: every fetch of a post adds a row
to the post table, every profile fetch a row to the insights table. Post
reports read each post at its **peak counters** (each counter's maximum over
the post's fetches), the rule these platforms use because a counter fetched
later may be lower. Account gauges (followers, following, views) come from the
insights table.

Scale: the post collapse is a hash aggregate on the post key (partial
aggregation before the shuffle); series windows are partitioned by account
and hold one row per bucket of the range; rankings are global top-k
(``TakeOrderedAndProject``) over one row per post.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions.columns import local_date, safe_div, z
from reachlens.operators.ranking import page_offset, top_k
from reachlens.operators.scope import (Scope, account_filter, period_label, restrict,
                                       restrict_periods)
from reachlens.operators.series import auto_grain, bucket_time, delta, running_total

TIKTOK_POSTS = (
    "tiktok_id string, post_id string, created_at timestamp, inserted_at timestamp, "
    "ingest_seq bigint, display_name string, share_url string, post_description string, "
    "hashtags array<string>, duration bigint, like_count bigint, comments_count bigint, "
    "share_count bigint, view_count bigint, engagement_count bigint, engagement_rate double")
TIKTOK_INSIGHTS = (
    "tiktok_id string, record_id string, inserted_at timestamp, ingest_seq bigint, "
    "display_name string, total_follower_count bigint, total_following_count bigint, "
    "total_like_count bigint, total_video_count bigint, total_video_views bigint")
TWITTER_POSTS = (
    "twitter_id string, tweet_id string, tweeted_at timestamp, saving_time timestamp, "
    "ingest_seq bigint, name string, tweet_type string, impression_count bigint, "
    "retweet_count bigint, reply_count bigint, like_count bigint, bookmark_count bigint, "
    "quote_count bigint, total_engagement bigint")
TWITTER_INSIGHTS = (
    "twitter_id string, record_id string, saving_time timestamp, ingest_seq bigint, "
    "name string, followers_count bigint, following_count bigint, tweet_count bigint, "
    "listed_count bigint, like_count bigint")
TWITTER_JOBS = (
    "workspace_id string, platform_id string, job_executed_at timestamp, credits_used bigint")

TT_COUNTERS = ["like_count", "comments_count", "share_count", "view_count", "engagement_count",
               "engagement_rate"]
TW_COUNTERS = ["impression_count", "retweet_count", "reply_count", "like_count", "bookmark_count",
               "quote_count", "total_engagement"]
# Sort columns the TikTok post table accepts; anything else sorts by engagement.
TT_SORTS = ["total_engagement", "engagements_count", "likes_count", "comments_count",
            "shares_count", "views_count", "created_time"]


def pct_or_null(current: Column, previous: Column) -> Column:
    """Percent change to 2 places; null ("N/A") when the previous value is 0."""
    return F.when(previous != 0, F.round(F.lit(100.0) * (current - previous) / previous, 2))


def _accounts(scope: Scope, *frames: tuple[DataFrame, str]) -> DataFrame:
    """Every requested account (kept even without data), or every account
    seen in the given (frame, id column) pairs when the scope names none."""
    if scope.accounts is not None:
        return frames[0][0].sparkSession.createDataFrame(
            [(a,) for a in scope.accounts], "account_id string")
    out = None
    for df, c in frames:
        ids = df.select(F.col(c).alias("account_id"))
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def _peak_posts(posts: DataFrame, account: str, key: str, created: str, fetched: str,
                counters: list[str], names: list[str]) -> DataFrame:
    """One row per post: peak counters, latest names, creation time."""
    latest = F.struct(F.col(fetched), F.col("ingest_seq"))
    return posts.groupBy(account, key).agg(
        *[F.max(c).alias(c) for c in counters],
        F.max(created).alias(created),
        F.max(fetched).alias(fetched),
        *[F.max_by(n, latest).alias(n) for n in names])


def _grid(accounts: DataFrame, key: str, first: date, last: date, grain: str) -> DataFrame:
    """Every account with every bucket start from ``first`` to ``last``."""
    step = F.expr("INTERVAL 1 MONTH") if grain == "month" else F.expr(
        "INTERVAL 7 DAYS") if grain == "week" else F.expr("INTERVAL 1 DAY")
    return accounts.select(F.col("account_id").alias(key),
                           F.explode(F.sequence(F.lit(first), F.lit(last), step)).alias("bucket"))


def _bucket_bounds(scope: Scope, grain: str, start: date | None = None) -> tuple[date, date]:
    start = start or scope.start
    if grain == "month":
        return start.replace(day=1), scope.end.replace(day=1)
    if grain == "week":
        back = (start.isoweekday() % 7)
        end_back = (scope.end.isoweekday() % 7)
        return start - timedelta(days=back), scope.end - timedelta(days=end_back)
    return start, scope.end


# ---------------------------------------------------------------- TikTok

def tiktok_peak_posts(posts: DataFrame, scope: Scope, periods: bool = False) -> DataFrame:
    """Posts created in the scope (or either period) at their peak counters."""
    cols = ["tiktok_id", "post_id", "created_at", "inserted_at", "ingest_seq", "display_name",
            *TT_COUNTERS]
    rows = posts.select(*cols)
    rows = (restrict_periods(rows, scope, "tiktok_id", "created_at") if periods
            else restrict(rows, scope, "tiktok_id", "created_at"))
    peaks = _peak_posts(rows, "tiktok_id", "post_id", "created_at", "inserted_at", TT_COUNTERS,
                        ["display_name"])
    return peaks.withColumn("day", local_date("created_at", scope.tz))


def tiktok_summary(posts: DataFrame, insights: DataFrame, scope: Scope) -> DataFrame:
    """Per account and metric: post totals (likes, comments, shares,
    engagements, views, posts) and peak followers and following, for the
    current and previous period, with percent change (null when the previous
    value is 0)."""
    peaks = tiktok_peak_posts(posts, scope, periods=True).withColumn(
        "period", period_label(F.col("day"), scope))
    post_measures = {"total_likes": z("like_count"), "total_comments": z("comments_count"),
                     "total_shares": z("share_count"), "total_engagements": z("engagement_count"),
                     "total_video_views": z("view_count"), "total_posts": F.lit(1)}
    post_aggs = [F.sum(F.when(F.col("period") == p, e)).alias(f"{n}__{p}")
                 for n, e in post_measures.items() for p in ("current", "previous")]
    post_totals = peaks.groupBy("tiktok_id").agg(
        F.max_by("display_name", "inserted_at").alias("page_name"), *post_aggs)
    ins = restrict_periods(insights.select("tiktok_id", "inserted_at", "total_follower_count",
                                           "total_following_count"),
                           scope, "tiktok_id", "inserted_at")
    ins = ins.withColumn("period", period_label(local_date("inserted_at", scope.tz), scope))
    gauge_aggs = [F.max(F.when(F.col("period") == p, F.col(c))).alias(f"{n}__{p}")
                  for n, c in [("total_follower_count", "total_follower_count"),
                               ("total_following_count", "total_following_count")]
                  for p in ("current", "previous")]
    gauges = ins.groupBy("tiktok_id").agg(*gauge_aggs)
    accounts = _accounts(scope, (post_totals, "tiktok_id"), (gauges, "tiktok_id")).withColumnRenamed(
        "account_id", "tiktok_id")
    wide = accounts.join(post_totals, "tiktok_id", "left").join(gauges, "tiktok_id", "left")
    metrics = [*post_measures, "total_follower_count", "total_following_count"]
    rows = F.array(*[F.struct(
        F.lit(m).alias("metric"),
        F.coalesce(F.col(f"{m}__current"), F.lit(0)).cast("bigint").alias("current"),
        F.coalesce(F.col(f"{m}__previous"), F.lit(0)).cast("bigint").alias("previous"))
        for m in metrics])
    out = wide.select("tiktok_id", F.coalesce("page_name", F.lit("")).alias("page_name"),
                      F.inline(rows))
    return out.withColumn("change_pct", pct_or_null(F.col("current"), F.col("previous")))


def _gauge_buckets(insights_rows: DataFrame, account: str, fetched: str, gauges: list[str],
                   scope: Scope, grain: str) -> DataFrame:
    bucket = bucket_time(F.col(fetched), grain, scope.tz)
    return insights_rows.groupBy(account, bucket.alias("bucket")).agg(
        *[F.max(g).alias(g) for g in gauges])


def tiktok_follower_trend(insights: DataFrame, scope: Scope, grain: str = "auto") -> DataFrame:
    """Per account and bucket: peak followers and video views, carried over
    buckets without a fetch (and over non-positive values), with changes that
    never go below 0. Buckets before an account's first fetch are dropped; one
    extra leading day is read so the first change has a seed."""
    grain = auto_grain(scope.start, scope.end) if grain == "auto" else grain
    seed_day = scope.start - timedelta(days=1)
    rows = restrict(insights.select("tiktok_id", "inserted_at", "total_follower_count",
                                    "total_video_views"),
                    scope, "tiktok_id", "inserted_at", seed_day, scope.end)
    per = _gauge_buckets(rows, "tiktok_id", "inserted_at",
                         ["total_follower_count", "total_video_views"], scope, grain)
    first, last = _bucket_bounds(scope, grain, seed_day)
    accounts = _accounts(scope, (per, "tiktok_id"))
    grid = _grid(accounts, "tiktok_id", first, last, grain)
    filled = grid.join(per, ["tiktok_id", "bucket"], "left")
    w = (Window.partitionBy("tiktok_id").orderBy("bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    followers = F.last(F.when(F.col("total_follower_count") > 0, F.col("total_follower_count")),
                       ignorenulls=True).over(w)
    views = F.last(F.when(F.col("total_video_views") > 0, F.col("total_video_views")),
                   ignorenulls=True).over(w)
    carried = filled.select("tiktok_id", "bucket", followers.alias("followers"),
                            F.coalesce(views, F.lit(0)).alias("video_views"))
    carried = carried.filter(F.col("followers").isNotNull())
    out = carried.select(
        "tiktok_id", "bucket", "followers", "video_views",
        delta(F.col("followers"), ["tiktok_id"], "bucket", clamp=True).alias("followers_change"),
        delta(F.col("video_views"), ["tiktok_id"], "bucket", clamp=True).alias("views_change"))
    return out.filter(F.col("bucket") >= F.lit(_bucket_bounds(scope, grain)[0]))


def tiktok_publishing(posts: DataFrame, scope: Scope) -> DataFrame:
    """Per account and local creation day (every day of the range): posts,
    views, likes, comments, shares, engagements and the mean engagement rate
    rounded to 2 places."""
    peaks = tiktok_peak_posts(posts, scope)
    daily = peaks.groupBy("tiktok_id", F.col("day").alias("bucket")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(z("view_count")).alias("views"), F.sum(z("like_count")).alias("likes"),
        F.sum(z("comments_count")).alias("comments"), F.sum(z("share_count")).alias("shares"),
        F.sum(z("engagement_count")).alias("engagements"),
        F.round(F.avg("engagement_rate"), 2).alias("engagement_rate"))
    grid = _grid(_accounts(scope, (daily, "tiktok_id")), "tiktok_id", scope.start, scope.end, "day")
    out = grid.join(daily, ["tiktok_id", "bucket"], "left")
    counts = ["posts", "views", "likes", "comments", "shares", "engagements"]
    return out.select("tiktok_id", "bucket",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.coalesce("engagement_rate", F.lit(0.0)).alias("engagement_rate"))


def tiktok_engagement_trend(posts: DataFrame, scope: Scope, grain: str = "auto") -> DataFrame:
    """Per account and creation bucket: likes, comments, shares and their sum,
    each also as a running total from the start of the range."""
    grain = auto_grain(scope.start, scope.end) if grain == "auto" else grain
    peaks = tiktok_peak_posts(posts, scope)
    per = peaks.groupBy("tiktok_id", bucket_time(F.col("created_at"), grain, scope.tz)
                        .alias("bucket")).agg(
        F.sum(z("like_count")).alias("likes"), F.sum(z("comments_count")).alias("comments"),
        F.sum(z("share_count")).alias("shares"))
    first, last = _bucket_bounds(scope, grain)
    grid = _grid(_accounts(scope, (per, "tiktok_id")), "tiktok_id", first, last, grain)
    filled = grid.join(per, ["tiktok_id", "bucket"], "left").select(
        "tiktok_id", "bucket",
        *[F.greatest(z(c), F.lit(0)).cast("bigint").alias(c) for c in ["likes", "comments", "shares"]])
    filled = filled.withColumn("engagement", F.col("likes") + F.col("comments") + F.col("shares"))
    return filled.select(
        "*", *[running_total(F.col(c), ["tiktok_id"], "bucket").alias(f"cumulative_{c}")
               for c in ["likes", "comments", "shares", "engagement"]])


def _latest_followers(insights: DataFrame, scope: Scope) -> DataFrame:
    rows = insights.filter(account_filter("tiktok_id", scope.accounts))
    return rows.groupBy("tiktok_id").agg(
        F.max_by("total_follower_count", F.struct("inserted_at", "ingest_seq"))
        .alias("total_follower_count"))


def _post_rows(posts: DataFrame, scope: Scope) -> DataFrame:
    peaks = tiktok_peak_posts(posts, scope)
    return peaks.select(
        "tiktok_id", F.col("display_name").alias("page_name"), "post_id",
        z("like_count").alias("likes_count"), z("comments_count").alias("comments_count"),
        z("share_count").alias("shares_count"), z("view_count").alias("views_count"),
        z("engagement_count").alias("engagements_count"),
        z("engagement_count").alias("total_engagement"),
        F.round("engagement_rate", 2).alias("engagement_rate"),
        F.col("created_at").alias("created_time"), F.col("inserted_at").alias("fetched_at"))


def tiktok_top_and_least(posts: DataFrame, insights: DataFrame, scope: Scope,
                         k: int = 5) -> DataFrame:
    """The k most and k least engaging posts of the requested accounts (the
    two lists may share posts), each with its account's latest followers."""
    rows = _post_rows(posts, scope)
    top = top_k(rows, [F.col("engagements_count").desc(), F.col("post_id")], k).withColumn(
        "category", F.lit("top_posts"))
    least = top_k(rows, [F.col("engagements_count").asc(), F.col("post_id")], k).withColumn(
        "category", F.lit("least_posts"))
    out = top.unionByName(least).join(_latest_followers(insights, scope), "tiktok_id", "left")
    return out.withColumn("total_follower_count", z("total_follower_count"))


def tiktok_post_table(posts: DataFrame, insights: DataFrame, scope: Scope,
                      sort: str = "total_engagement", page: int = 1, size: int = 10) -> DataFrame:
    """A sorted page of posts, each with its account's number of posts in
    range and latest followers."""
    sort = sort.strip() if sort and sort.strip() in TT_SORTS else "total_engagement"
    rows = _post_rows(posts, scope)
    per_account = rows.groupBy("tiktok_id").agg(F.count(F.lit(1)).alias("account_posts"))
    rows = (rows.join(per_account, "tiktok_id")
            .join(_latest_followers(insights, scope), "tiktok_id", "left")
            .withColumn("total_follower_count", z("total_follower_count")))
    return page_offset(rows, [F.col(sort).desc(), F.col("post_id")], page, size)


# ---------------------------------------------------------------- Twitter

def twitter_peak_tweets(tweets: DataFrame, scope: Scope, periods: bool = False) -> DataFrame:
    cols = ["twitter_id", "tweet_id", "tweeted_at", "saving_time", "ingest_seq", "name",
            *TW_COUNTERS]
    rows = tweets.select(*cols)
    rows = (restrict_periods(rows, scope, "twitter_id", "tweeted_at") if periods
            else restrict(rows, scope, "twitter_id", "tweeted_at"))
    peaks = _peak_posts(rows, "twitter_id", "tweet_id", "tweeted_at", "saving_time", TW_COUNTERS,
                        ["name"])
    return peaks.withColumn("day", local_date("tweeted_at", scope.tz))


def twitter_summary(tweets: DataFrame, insights: DataFrame, scope: Scope) -> DataFrame:
    """Per account and metric, current and previous period: the latest
    profile counters of the period (followers, following, tweets, lists) and
    summed peak tweet counters, with percent change (null when previous is 0)."""
    peaks = twitter_peak_tweets(tweets, scope, periods=True).withColumn(
        "period", period_label(F.col("day"), scope))
    tweet_measures = {c: z(c) for c in TW_COUNTERS}
    tweet_measures["posts_tweet_count"] = F.lit(1)
    tweet_aggs = [F.sum(F.when(F.col("period") == p, e)).alias(f"{n}__{p}")
                  for n, e in tweet_measures.items() for p in ("current", "previous")]
    tweet_totals = peaks.groupBy("twitter_id").agg(
        F.max_by("name", "saving_time").alias("tweet_name"), *tweet_aggs)
    profile_cols = ["followers_count", "following_count", "tweet_count", "listed_count"]
    prof = restrict_periods(insights.select("twitter_id", "saving_time", "ingest_seq", "name",
                                            *profile_cols),
                            scope, "twitter_id", "saving_time")
    prof = prof.withColumn("period", period_label(local_date("saving_time", scope.tz), scope))
    version = F.struct("saving_time", "ingest_seq")
    latest = prof.groupBy("twitter_id", "period").agg(
        F.max_by(F.struct("name", *profile_cols), version).alias("p"))
    prof_aggs = [F.max(F.when(F.col("period") == p, F.col(f"p.{c}"))).alias(f"{c}__{p}")
                 for c in profile_cols for p in ("current", "previous")]
    names = latest.groupBy("twitter_id").agg(
        F.max_by("p.name", F.col("period") == "current").alias("name"), *prof_aggs)
    accounts = _accounts(scope, (tweet_totals, "twitter_id"), (names, "twitter_id")).withColumnRenamed(
        "account_id", "twitter_id")
    wide = accounts.join(names, "twitter_id", "left").join(tweet_totals, "twitter_id", "left")
    metrics = [*profile_cols, *tweet_measures]
    rows = F.array(*[F.struct(
        F.lit(m).alias("metric"),
        F.coalesce(F.col(f"{m}__current"), F.lit(0)).cast("bigint").alias("current"),
        F.coalesce(F.col(f"{m}__previous"), F.lit(0)).cast("bigint").alias("previous"))
        for m in metrics])
    out = wide.select("twitter_id", F.coalesce("name", "tweet_name", F.lit("")).alias("name"),
                      F.inline(rows))
    return out.withColumn("change_pct", pct_or_null(F.col("current"), F.col("previous")))


def twitter_engagement_trend(tweets: DataFrame, scope: Scope) -> DataFrame:
    """Per account and local day of the range: tweets, impressions, total
    engagement and the five interaction counts, on peak tweet counters."""
    peaks = twitter_peak_tweets(tweets, scope)
    measures = ["impression_count", "total_engagement", "retweet_count", "reply_count",
                "like_count", "bookmark_count", "quote_count"]
    daily = peaks.groupBy("twitter_id", F.col("day").alias("bucket")).agg(
        F.count(F.lit(1)).alias("tweet_count"), *[F.sum(z(c)).alias(c) for c in measures])
    grid = _grid(_accounts(scope, (daily, "twitter_id")), "twitter_id", scope.start, scope.end,
                 "day")
    out = grid.join(daily, ["twitter_id", "bucket"], "left")
    return out.select("twitter_id", "bucket",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["tweet_count", *measures]])


def twitter_follower_trend(insights: DataFrame, scope: Scope) -> DataFrame:
    """Per account and local day: the day's latest followers and following,
    carried over days without a fetch, with daily changes clamped at 0 (the
    first day's change is 0). Days before an account's first fetch in range
    are dropped."""
    rows = restrict(insights.select("twitter_id", "saving_time", "ingest_seq", "followers_count",
                                    "following_count"),
                    scope, "twitter_id", "saving_time")
    version = F.struct("saving_time", "ingest_seq")
    daily = rows.groupBy("twitter_id", local_date("saving_time", scope.tz).alias("bucket")).agg(
        F.max_by(F.struct("followers_count", "following_count"), version).alias("p"))
    grid = _grid(_accounts(scope, (daily, "twitter_id")), "twitter_id", scope.start, scope.end,
                 "day")
    filled = grid.join(daily, ["twitter_id", "bucket"], "left")
    w = (Window.partitionBy("twitter_id").orderBy("bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = filled.select(
        "twitter_id", "bucket",
        F.last("p.followers_count", ignorenulls=True).over(w).alias("followers"),
        F.last("p.following_count", ignorenulls=True).over(w).alias("following"),
        F.max(F.col("p").isNotNull().cast("int")).over(w).alias("_seen"))
    carried = carried.filter(F.col("_seen") == 1).drop("_seen")
    return carried.select(
        "twitter_id", "bucket", z("followers").alias("followers"),
        z("following").alias("following"),
        delta(z("followers"), ["twitter_id"], "bucket", clamp=True).alias("followers_change"),
        delta(z("following"), ["twitter_id"], "bucket", clamp=True).alias("following_change"))


def twitter_ranked_tweets(tweets: DataFrame, scope: Scope, metric: str = "total_engagement",
                          k: int = 10, ascending: bool = False) -> DataFrame:
    """The best (or worst) k tweets on peak counters by ``metric``."""
    metric = metric if metric in TW_COUNTERS else "total_engagement"
    peaks = twitter_peak_tweets(tweets, scope)
    rows = peaks.select("twitter_id", "name", "tweet_id", "tweeted_at",
                        *[z(c).alias(c) for c in TW_COUNTERS])
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    return top_k(rows, [order, F.col("tweet_id")], k)


def twitter_credits_used(jobs: DataFrame, scope: Scope) -> DataFrame:
    """API credits spent per workspace and account by jobs run in the range."""
    rows = restrict(jobs, scope, "platform_id", "job_executed_at")
    return rows.groupBy("workspace_id", "platform_id").agg(
        F.sum(z("credits_used")).cast("bigint").alias("credits_used"),
        F.count(F.lit(1)).alias("jobs"))


# ---------------------------------------------------------------- account days

def account_day_snapshots(profiles: DataFrame, posts: DataFrame, platform: str, account: str,
                          fetched: str, gauges: dict[str, str], post_key: str, created: str,
                          post_fetched: str, counters: dict[str, str]) -> DataFrame:
    """Daily account rows keyed by (account, UTC day of a profile fetch).

    Each row carries the day's latest profile gauges (``gauges`` maps output
    name to input column) and totals over the account's stored posts created
    up to that day, every post at its peak counters (``counters`` maps output
    name to input column). Post totals are summed per creation day and turned
    into running sums over each account's days, so no post is read twice.
    """
    version = F.struct(F.col(fetched), F.col("ingest_seq"))
    prof = profiles.select(account, fetched, "ingest_seq", *gauges.values())
    days = prof.groupBy(account, F.to_date(fetched).alias("day")).agg(
        F.max_by(F.struct(*[F.col(c).alias(n) for n, c in gauges.items()]), version).alias("g"))
    peaks = posts.select(account, post_key, created, *counters.values()).groupBy(
        account, post_key).agg(F.min(created).alias(created),
                               *[F.max(c).alias(n) for n, c in counters.items()])
    per_day = peaks.groupBy(account, F.to_date(created).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(z(n)).alias(n) for n in counters])
    span = days.groupBy(account).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    first_post = per_day.groupBy(account).agg(F.min("day").alias("p0"))
    span = span.join(first_post, account, "left").select(
        account, F.least(F.coalesce("p0", "lo"), F.col("lo")).alias("lo"), "hi")
    grid = span.select(account, F.explode(F.sequence("lo", "hi")).alias("day"))
    sums = ["posts", *counters]
    running = grid.join(per_day, [account, "day"], "left").select(
        account, "day", *[running_total(z(c), [account], "day").alias(c) for c in sums])
    out = days.join(running, [account, "day"], "left")
    return out.select(F.lit(platform).alias("platform"), F.col(account).alias("account_id"), "day",
                      *[F.col(f"g.{n}").alias(n) for n in gauges],
                      *[z(c).cast("bigint").alias(c) for c in sums])


def tiktok_account_days(insights: DataFrame, posts: DataFrame) -> DataFrame:
    return account_day_snapshots(
        insights, posts, "tiktok", "tiktok_id", "inserted_at",
        {"followers": "total_follower_count", "following": "total_following_count"},
        "post_id", "created_at", "inserted_at",
        {"views": "view_count", "likes": "like_count", "comments": "comments_count",
         "shares": "share_count"})


def twitter_account_days(insights: DataFrame, tweets: DataFrame) -> DataFrame:
    return account_day_snapshots(
        insights, tweets, "twitter", "twitter_id", "saving_time",
        {"followers": "followers_count", "following": "following_count"},
        "tweet_id", "tweeted_at", "saving_time",
        {"views": "impression_count", "likes": "like_count", "comments": "reply_count",
         "shares": "retweet_count"})


def bundle(reports: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Several reports as one table of (report, account, row JSON)."""
    out = None
    for name, (df, account) in reports.items():
        rows = df.select(F.lit(name).alias("report"), F.col(account).cast("string").alias("account_id"),
                         F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                   {"ignoreNullFields": "false"}).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def engagement_rate(engagement: Column, views: Column) -> Column:
    """100 * engagement / views, 0 without views."""
    return F.lit(100.0) * safe_div(engagement, views)
