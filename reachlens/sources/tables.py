"""Declared schemas and readers for the stored tables.

Every table is append-only Parquet with a fixed schema; nothing is inferred.
Readers return lazy DataFrames, so column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FB_REACTIONS = "`like` bigint, love bigint, haha bigint, wow bigint, sad bigint, angry bigint, thankful bigint"

SCHEMAS: dict[str, str] = {
    "fb_post_snapshots": (
        "page_id string, post_id string, created_time timestamp, saving_time timestamp, "
        "ingest_seq bigint, page_name string, permalink string, status_type string, "
        "media_type string, message string, message_tags array<string>, "
        f"{_FB_REACTIONS}, comments bigint, shares bigint, post_clicks bigint, "
        "post_impressions bigint, post_impressions_unique bigint, post_impressions_paid bigint, "
        "post_impressions_organic bigint, post_impressions_viral bigint, post_video_views bigint, "
        "full_picture string"),
    "fb_page_insights": (
        "page_id string, created_time timestamp, saving_time timestamp, ingest_seq bigint, "
        "page_fans bigint, page_follows bigint, page_fan_adds_unique bigint, "
        "page_fan_removes_unique bigint, page_impressions bigint, page_impressions_unique bigint, "
        "page_post_engagements bigint, talking_about_count bigint, page_positive_feedback bigint, "
        "page_negative_feedback bigint, page_views bigint, page_fans_country array<string>, "
        "page_fans_city array<string>, page_fans_gender_age array<string>, "
        "page_fans_online array<string>"),
    "ig_post_snapshots": (
        "instagram_id string, media_id string, post_created_at timestamp, "
        "stored_event_at timestamp, ingest_seq bigint, username string, media_type string, "
        "entity_type string, caption string, hashtags array<string>, permalink string, "
        "like_count bigint, comments_count bigint, saved bigint, shares bigint, reach bigint, "
        "impressions bigint, views bigint, video_views bigint, replies bigint, exits bigint, "
        "taps_forward bigint, taps_back bigint, reels_avg_watch_time bigint, "
        "reels_total_watch_time bigint"),
    "ig_account_insights": (
        "instagram_id string, record_id string, created_time timestamp, "
        "stored_event_at timestamp, ingest_seq bigint, followers_count bigint, "
        "follows_count bigint, media_count bigint, impressions bigint, reach bigint, "
        "profile_views bigint, accounts_engaged bigint, views bigint, "
        "online_followers array<string>, audience_country array<string>, "
        "audience_city array<string>, audience_gender_age array<string>"),
    "ad_daily_insights": (
        "account_id string, campaign_id string, adset_id string, ad_id string, "
        "insights_date date, inserted_at timestamp, ingest_seq bigint, ad_name string, "
        "campaign_name string, spend double, impressions bigint, reach bigint, clicks bigint, "
        "unique_clicks bigint, actions_link_click bigint, actions_post_engagement bigint, "
        "actions_lead bigint, actions_offsite_conversion_fb_pixel_lead bigint, "
        "actions_purchase bigint, actions_offsite_conversion_fb_pixel_purchase bigint, "
        "actions_mobile_app_install bigint, ctr double, cpc double, cpm double"),
    "ad_campaigns": (
        "account_id string, campaign_id string, inserted_at timestamp, name string, "
        "objective string, status string, effective_status string, daily_budget string, "
        "created_time timestamp, start_time timestamp, stop_time timestamp"),
    "competitor_posts": (
        "facebook_id string, post_id string, created_at timestamp, inserted_at timestamp, "
        "ingest_seq bigint, page_name string, media_type string, caption string, "
        f"hashtags array<string>, {_FB_REACTIONS}, comments bigint, shares bigint, "
        "followers_count bigint, permalink string"),
    "competitor_profiles": (
        "record_id string, page_id string, inserted_at timestamp, ingest_seq bigint, "
        "page_name string, page_category string, biography string, followers_count bigint, "
        "total_fan_count bigint, talking_about_this bigint"),
    "listening_topics": (
        "topic_id string, workspace_id string, name string, include_keywords array<string>, "
        "exclude_keywords array<string>, include_any array<string>, include_all array<string>, "
        "exact_match boolean, case_sensitive boolean, include_authors array<string>, "
        "exclude_authors array<string>, languages array<string>, regions array<string>, "
        "excluded_subreddits array<string>, mentions_limit bigint, is_active boolean, "
        "created_at timestamp"),
    "mention_payloads": (
        "topic_id string, platform string, keyword string, raw_data string, work_order string, "
        "ingested_at timestamp, ingest_seq bigint"),
    "stored_mentions": (
        "mention_id string, topic_id string, platform string, native_id string, "
        "content_hash string, author_id string, author_name string, author_followers bigint, "
        "post_text string, language string, url string, posted_at timestamp, "
        "created_at timestamp, updated_at timestamp, likes_count bigint, comments_count bigint, "
        "shares_count bigint, total_engagement bigint, sentiment_label string, "
        "sentiment_score double, sentiment_override string, matched_keywords array<string>, "
        "ai_tags array<string>, post_read boolean, bookmark boolean, post_irrelevant boolean"),
    "plan_postings": (
        "plan_id string, workspace_id string, folder_id string, labels array<string>, "
        "platform string, platform_id string, posted_id string, updated_at timestamp"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Jobs derive UTC dates and months from stored instants, whatever a machine's zone, and read
# payloads whose JSON objects repeat a key.
PINNED_CONF = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def pin_session(spark: SparkSession) -> None:
    for name, value in PINNED_CONF.items():
        spark.conf.set(name, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` with its declared schema."""
    pin_session(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def keyed_json(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows as (key, value) JSON records for a message sink: the key joins the
    key columns with ``_``, the value is the whole row."""
    return df.select(F.concat_ws("_", *[F.col(c).cast("string") for c in key_cols]).alias("key"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("value"))
