"""Declared schemas of the raw inputs.

Every reader applies one of these, so no schema is inferred at run time and
Catalyst prunes nested fields the job does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLACE = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("city", T.StringType())]
)

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source_app", T.StringType()),
        T.StructField("retweet_of", T.LongType()),
        T.StructField("reply_to", T.LongType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("place", PLACE),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

NEWS_SOURCE = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

ARTICLE = T.StructType(
    [
        T.StructField("source", NEWS_SOURCE),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("url_to_image", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

NEWS_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_results", T.LongType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
    ]
)

TWEET_ANNOTATIONS = T.StructType(
    [
        T.StructField("annotation_id", T.LongType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("annotator_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

LEXICON = T.StructType([T.StructField("word", T.StringType()), T.StructField("line_no", T.LongType())])

SEARCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

TABLES = {
    "tweets": TWEETS,
    "accounts": ACCOUNTS,
    "news_responses": NEWS_RESPONSES,
    "tweet_annotations": TWEET_ANNOTATIONS,
    "positive_lexicon": LEXICON,
    "negative_lexicon": LEXICON,
    "search_terms": SEARCH_TERMS,
}
