"""Every batch job by name, for the command line and scheduled runs.

Each job takes (spark, folder) where ``folder`` holds the stored tables as
``<name>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from reachlens.listening import alerts, voices
from reachlens.listening import jobs as listening
from reachlens.plans import (ads, campaigns, competitors, export, facebook, instagram, listings,
                             maintenance, media, overview, pinterest, unified, youtube)

JOBS = {
    "fb_post_summary": facebook.fb_post_summary_job,
    "fb_page_summary": facebook.fb_page_summary_job,
    "fb_audience_growth": facebook.fb_audience_growth_job,
    "fb_audience_totals": facebook.fb_audience_totals_job,
    "fb_publishing": facebook.fb_publishing_job,
    "fb_top_posts": facebook.fb_top_posts_job,
    "fb_active_hours": facebook.fb_active_hours_job,
    "fb_active_days": facebook.fb_active_days_job,
    "fb_page_trend": facebook.fb_page_trend_job,
    "fb_demographics": facebook.fb_demographics_job,
    "fb_locations": facebook.fb_locations_job,
    "ig_summary": instagram.ig_summary_job,
    "ig_audience_growth": instagram.ig_audience_growth_job,
    "ig_publishing": instagram.ig_publishing_job,
    "ig_top_posts": instagram.ig_top_posts_job,
    "ig_active_times": instagram.ig_active_times_job,
    "ig_impressions": instagram.ig_impressions_job,
    "ig_engagement": instagram.ig_engagement_job,
    "ig_hashtags": instagram.ig_hashtags_job,
    "ig_stories": instagram.ig_stories_job,
    "ig_reels": instagram.ig_reels_job,
    "ig_audience": instagram.ig_audience_job,
    "ads_summary": ads.ads_summary_job,
    "ads_trend": ads.ads_trend_job,
    "ads_results_by_objective": ads.ads_results_by_objective_job,
    "ads_ranked": ads.ads_ranked_job,
    "ads_entity_table": ads.ads_entity_table_job,
    "ads_facets": ads.ads_facets_job,
    "competitor_activity_by_type": competitors.competitor_activity_by_type_job,
    "competitor_type_detail": competitors.competitor_type_detail_job,
    "competitor_top_and_least": competitors.competitor_top_and_least_job,
    "competitor_hashtags": competitors.competitor_hashtags_job,
    "competitor_hashtag_detail": competitors.competitor_hashtag_detail_job,
    "competitor_reactions": competitors.competitor_reactions_job,
    "competitor_engagement_series": competitors.competitor_engagement_series_job,
    "competitor_leaderboard": competitors.competitor_leaderboard_job,
    "competitor_biographies": competitors.competitor_biographies_job,
    "competitor_follower_series": competitors.competitor_follower_series_job,
    "fill_competitor_followers": competitors.fill_competitor_followers_job,
    "competitor_table": competitors.competitor_table_job,
    "competitor_type_mix": competitors.competitor_type_mix_job,
    "campaign_members": campaigns.campaign_members_job,
    "campaign_summary": campaigns.campaign_summary_job,
    "campaign_breakdown": campaigns.campaign_breakdown_job,
    "campaign_series": campaigns.campaign_series_job,
    "unmapped_groups": campaigns.unmapped_groups_job,
    "post_scorecard": campaigns.post_scorecard_job,
    "daily_post_rollup": overview.daily_post_rollup_job,
    "daily_follower_rollup": overview.daily_follower_rollup_job,
    "overview_summary": overview.overview_summary_job,
    "overview_by_platform": overview.overview_by_platform_job,
    "overview_by_account": overview.overview_by_account_job,
    "overview_account_change": overview.overview_account_change_job,
    "overview_account_series": overview.overview_account_series_job,
    "overview_top_posts": overview.overview_top_posts_job,
    "overview_platform_series": overview.overview_platform_series_job,
    "approx_monthly_distinct_posts": overview.approx_monthly_distinct_posts_job,
    "normalize_mentions": listening.normalize_mentions_job,
    "route_dead_letters": listening.route_dead_letters_job,
    "match_topics": listening.match_topics_job,
    "tag_keywords": listening.tag_keywords_job,
    "dedup_mentions": listening.dedup_mentions_job,
    "admit_within_budget": listening.admit_within_budget_job,
    "daily_mention_stats": listening.daily_mention_stats_job,
    "enrichment_backlog": listening.enrichment_backlog_job,
    "enrich_mentions": listening.enrich_mentions_job,
    "mention_feed": listening.mention_feed_job,
    "mention_kpis": listening.mention_kpis_job,
    "mention_trends": listening.mention_trends_job,
    "mention_distributions": listening.mention_distributions_job,
    "mark_mentions_read": listening.mark_mentions_read_job,
    "mention_usage": listening.mention_usage_job,
    "export_mentions_csv": listening.export_mentions_csv_job,
    "approx_topic_authors": listening.approx_topic_authors_job,
    "ingest_mention_stream": listening.ingest_mention_stream_job,
    "compact_snapshots": maintenance.compact_snapshots_job,
    "append_snapshots": maintenance.append_snapshots_job,
    "stale_media": media.stale_media_job,
    "flatten_series": export.flatten_series_job,
    "youtube_summary": youtube.youtube_summary_job,
    "youtube_ranked_videos": youtube.youtube_ranked_videos_job,
    "youtube_views_trend": youtube.youtube_views_trend_job,
    "youtube_traffic_sources": youtube.youtube_traffic_sources_job,
    "youtube_channel_trend": youtube.youtube_channel_trend_job,
    "youtube_publishing": youtube.youtube_publishing_job,
    "pinterest_cohorts": pinterest.pinterest_cohorts_job,
    "pinterest_summary": pinterest.pinterest_summary_job,
    "pinterest_trend": pinterest.pinterest_trend_job,
    "pinterest_ranked_pins": pinterest.pinterest_ranked_pins_job,
    "gmb_daily_activity": listings.gmb_daily_activity_job,
    "gmb_publishing": listings.gmb_publishing_job,
    "share_of_voice": voices.share_of_voice_job,
    "top_voices": voices.top_voices_job,
    "listening_alerts": alerts.listening_alerts_job,
    "unified_posts": unified.unified_posts_job,
    "unified_account_days": unified.unified_account_days_job,
    "plan_backfill": unified.plan_backfill_job,
    "gmb_summary": listings.gmb_summary_job,
    "gmb_top_keywords": listings.gmb_top_keywords_job,
    "gmb_review_summary": listings.gmb_review_summary_job,
}
