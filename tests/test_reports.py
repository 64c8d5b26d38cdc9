"""Every report equals its reference SQL, on the small tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from reachlens.listening import jobs as listening
from reachlens.listening import listening_sql, voices, voices_sql
from reachlens.plans import listings, listings_sql, pinterest, pinterest_sql, unified, unified_sql, youtube, youtube_sql
from reachlens.plans import (ads, ads_sql, campaigns, campaigns_sql, competitors, competitors_sql,
                             facebook, facebook_sql, instagram, instagram_sql, maintenance,
                             maintenance_sql, media, media_sql, overview, overview_sql)

CASES = [
    (facebook.fb_post_summary_job, facebook_sql.POST_SUMMARY_SQL),
    (facebook.fb_page_summary_job, facebook_sql.PAGE_SUMMARY_SQL),
    (facebook.fb_audience_growth_job, facebook_sql.AUDIENCE_GROWTH_SQL),
    (facebook.fb_audience_totals_job, facebook_sql.AUDIENCE_TOTALS_SQL),
    (facebook.fb_publishing_job, facebook_sql.PUBLISHING_SQL),
    (facebook.fb_top_posts_job, facebook_sql.TOP_POSTS_SQL),
    (facebook.fb_active_hours_job, facebook_sql.ACTIVE_HOURS_SQL),
    (facebook.fb_active_days_job, facebook_sql.ACTIVE_DAYS_SQL),
    (facebook.fb_page_trend_job, facebook_sql.PAGE_TREND_SQL),
    (facebook.fb_demographics_job, facebook_sql.DEMOGRAPHICS_SQL),
    (facebook.fb_locations_job, facebook_sql.LOCATIONS_SQL),
    (instagram.ig_summary_job, instagram_sql.SUMMARY_SQL),
    (instagram.ig_audience_growth_job, instagram_sql.AUDIENCE_GROWTH_SQL),
    (instagram.ig_publishing_job, instagram_sql.PUBLISHING_SQL),
    (instagram.ig_top_posts_job, instagram_sql.TOP_POSTS_SQL),
    (instagram.ig_active_times_job, instagram_sql.ACTIVE_TIMES_SQL),
    (instagram.ig_impressions_job, instagram_sql.IMPRESSIONS_SQL),
    (instagram.ig_engagement_job, instagram_sql.ENGAGEMENT_SQL),
    (instagram.ig_hashtags_job, instagram_sql.HASHTAGS_SQL),
    (instagram.ig_stories_job, instagram_sql.STORIES_SQL),
    (instagram.ig_reels_job, instagram_sql.REELS_SQL),
    (instagram.ig_audience_job, instagram_sql.AUDIENCE_SQL),
    (ads.ads_summary_job, ads_sql.SUMMARY_SQL),
    (ads.ads_trend_job, ads_sql.TREND_SQL),
    (ads.ads_results_by_objective_job, ads_sql.RESULTS_BY_OBJECTIVE_SQL),
    (ads.ads_ranked_job, ads_sql.RANKED_SQL),
    (ads.ads_entity_table_job, ads_sql.ENTITY_TABLE_SQL),
    (ads.ads_facets_job, ads_sql.FACETS_SQL),
    (competitors.competitor_type_mix_job, competitors_sql.TYPE_MIX_SQL),
    (media.stale_media_job, media_sql.STALE_MEDIA_SQL),
    (maintenance.compact_snapshots_job, maintenance_sql.COMPACT_SQL),
    (maintenance.append_snapshots_job, maintenance_sql.APPEND_SQL),
    (listening.ingest_mention_stream_job, listening_sql.INGEST_SQL),
    (listening.normalize_mentions_job, listening_sql.NORMALIZE_SQL),
    (listening.match_topics_job, listening_sql.MATCH_SQL),
    (listening.tag_keywords_job, listening_sql.TAG_SQL),
    (listening.dedup_mentions_job, listening_sql.DEDUP_SQL),
    (listening.admit_within_budget_job, listening_sql.ADMIT_SQL),
    (listening.daily_mention_stats_job, listening_sql.DAILY_STATS_SQL),
    (listening.enrichment_backlog_job, listening_sql.BACKLOG_SQL),
    (listening.mention_feed_job, listening_sql.FEED_SQL),
    (listening.mention_kpis_job, listening_sql.KPIS_SQL),
    (listening.mention_trends_job, listening_sql.TRENDS_SQL),
    (listening.mention_distributions_job, listening_sql.DISTRIBUTIONS_SQL),
    (listening.mark_mentions_read_job, listening_sql.MARK_READ_SQL),
    (listening.mention_usage_job, listening_sql.USAGE_SQL),
    (listening.export_mentions_csv_job, listening_sql.EXPORT_SQL),
    (voices.share_of_voice_job, voices_sql.SHARE_OF_VOICE_SQL),
    (voices.top_voices_job, voices_sql.TOP_VOICES_SQL),
    (overview.daily_post_rollup_job, overview_sql.POST_ROLLUP_SQL),
    (overview.daily_follower_rollup_job, overview_sql.FOLLOWER_ROLLUP_SQL),
    (overview.overview_summary_job, overview_sql.SUMMARY_SQL),
    (overview.overview_by_platform_job, overview_sql.BY_PLATFORM_SQL),
    (overview.overview_by_account_job, overview_sql.BY_ACCOUNT_SQL),
    (overview.overview_account_change_job, overview_sql.ACCOUNT_CHANGE_SQL),
    (overview.overview_account_series_job, overview_sql.ACCOUNT_SERIES_SQL),
    (overview.overview_top_posts_job, overview_sql.TOP_POSTS_SQL),
    (overview.overview_platform_series_job, overview_sql.PLATFORM_SERIES_SQL),
    (campaigns.campaign_members_job, campaigns_sql.MEMBERS_SQL),
    (campaigns.campaign_summary_job, campaigns_sql.SUMMARY_SQL),
    (campaigns.campaign_breakdown_job, campaigns_sql.BREAKDOWN_SQL),
    (campaigns.campaign_series_job, campaigns_sql.SERIES_SQL),
    (campaigns.unmapped_groups_job, campaigns_sql.UNMAPPED_SQL),
    (campaigns.post_scorecard_job, campaigns_sql.SCORECARD_SQL),
    (competitors.competitor_activity_by_type_job, competitors_sql.ACTIVITY_BY_TYPE_SQL),
    (competitors.competitor_type_detail_job, competitors_sql.TYPE_DETAIL_SQL),
    (competitors.competitor_top_and_least_job, competitors_sql.TOP_AND_LEAST_SQL),
    (competitors.competitor_hashtags_job, competitors_sql.HASHTAGS_SQL),
    (competitors.competitor_hashtag_detail_job, competitors_sql.HASHTAG_DETAIL_SQL),
    (competitors.competitor_reactions_job, competitors_sql.REACTIONS_SQL),
    (competitors.competitor_engagement_series_job, competitors_sql.ENGAGEMENT_SERIES_SQL),
    (competitors.competitor_leaderboard_job, competitors_sql.LEADERBOARD_SQL),
    (competitors.competitor_biographies_job, competitors_sql.BIOGRAPHIES_SQL),
    (competitors.competitor_follower_series_job, competitors_sql.FOLLOWER_SERIES_SQL),
    (competitors.fill_competitor_followers_job, competitors_sql.FILL_FOLLOWERS_SQL),
    (pinterest.pinterest_cohorts_job, pinterest_sql.COHORTS_SQL),
    (pinterest.pinterest_summary_job, pinterest_sql.SUMMARY_SQL),
    (pinterest.pinterest_trend_job, pinterest_sql.TREND_SQL),
    (pinterest.pinterest_ranked_pins_job, pinterest_sql.RANKED_PINS_SQL),
    (youtube.youtube_traffic_sources_job, youtube_sql.TRAFFIC_SOURCES_SQL),
    (youtube.youtube_channel_trend_job, youtube_sql.CHANNEL_TREND_SQL),
    (youtube.youtube_publishing_job, youtube_sql.PUBLISHING_SQL),
    (listings.gmb_daily_activity_job, listings_sql.DAILY_ACTIVITY_SQL),
    (listings.gmb_publishing_job, listings_sql.PUBLISHING_SQL),
    (unified.unified_posts_job, unified_sql.POSTS_SQL),
    (unified.unified_account_days_job, unified_sql.ACCOUNT_DAYS_SQL),
    (unified.plan_backfill_job, unified_sql.MISSING_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_sql(spark, folder, job, sql):
    from conftest import data_root
    path = f"{data_root()}/{folder}"
    assert_same(job(spark, path), duck(path), sql)
