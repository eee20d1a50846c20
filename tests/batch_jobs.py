"""The batch jobs of the library by name, for tests that run all of them."""

from postlens.plans import influence, ingest, itemsets, posts, retention, sentiment, spread, suggestions, timeline, withdrawals

READ_ONLY_JOBS = {
    "extract_mentions": posts.extract_mentions,
    "mention_counts": posts.mention_counts,
    "top_mentioned": posts.top_mentioned,
    "extract_hashtag_tokens": posts.extract_hashtag_tokens,
    "extract_hashtags": posts.extract_hashtags,
    "hashtag_counts": posts.hashtag_counts,
    "top_hashtags": posts.top_hashtags,
    "entity_hashtag_counts": posts.entity_hashtag_counts,
    "filter_hashtag": posts.filter_hashtag,
    "filter_engaged": posts.filter_engaged,
    "post_counts": posts.post_counts,
    "top_retweeted": posts.top_retweeted,
    "hashtag_baskets": posts.hashtag_baskets,
    "hashtag_pairs": posts.hashtag_pairs,
    "mention_pairs": posts.mention_pairs,
    "top_retweeted_by_hashtag": posts.top_retweeted_by_hashtag,
    "top_locations_by_hashtag": posts.top_locations_by_hashtag,
    "from_documents": posts.from_documents,
    "hashtag_counts_by_period": posts.hashtag_counts_by_period,
    "mention_counts_by_period": posts.mention_counts_by_period,
    "approx_top_mentions": posts.approx_top_mentions,
    "score_sentiment": sentiment.score_sentiments,
    "sentiment_share": sentiment.sentiment_share,
    "location_share": sentiment.location_share,
    "text_sentiments": sentiment.text_sentiments,
    "hashtag_report": sentiment.hashtag_report,
    "compare_trends": sentiment.compare_trends,
    "sentiment_share_by_hashtag": sentiment.sentiment_share_by_hashtag,
    "location_share_by_hashtag": sentiment.location_share_by_hashtag,
    "compare_trends_by_hashtag": sentiment.compare_trends_by_hashtag,
    "sentiment_by_location": sentiment.sentiment_by_location,
    "sentiment_confusion": sentiment.sentiment_confusion,
    "hourly_sentiment_archive": sentiment.hourly_sentiment_archive,
    "hashtag_sentiment_by_location": sentiment.hashtag_sentiment_by_location,
    "itemsets_fpgrowth": itemsets.itemsets_fpgrowth,
    "itemsets_apriori": itemsets.itemsets_apriori,
    "itemsets_maximal": itemsets.itemsets_maximal,
    "rank_itemsets": itemsets.rank_itemsets,
    "engagement_itemsets_fpgrowth": itemsets.engagement_itemsets_fpgrowth,
    "engagement_itemsets_apriori": itemsets.engagement_itemsets_apriori,
    "normalize_live": ingest.normalize_live,
    "to_documents": ingest.to_documents,
    "duplicate_posts": ingest.duplicate_posts,
    "live_duplicate_rate_per_window": ingest.live_duplicate_rate_per_window,
    "append_new_posts": ingest.append_new_posts,
    "read_archive": ingest.read_archive,
    "archive_hashtag_counts_per_hour": ingest.archive_hashtag_counts_per_hour,
    "mention_influence": influence.mention_influence,
    "suggest_hashtags": suggestions.suggest_hashtags,
    "pushed_hashtags": spread.pushed_hashtags,
    "viral_originals": spread.viral_originals,
    "hashtag_timeline": timeline.hashtag_timeline,
    "archive_old_posts": retention.archive_old_posts,
    "apply_deletions": withdrawals.apply_deletions,
}
