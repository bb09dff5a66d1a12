"""Declared schemas of the feed and of the tables built from it.

Bronze keeps whatever the landed documents carry; everything after bronze is
conformed to these declared types, so a field the feed has not sent yet reads
as null instead of breaking a projection.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

# One video item of a trending-list response, restricted to the fields the
# snapshot table is built from.  Counters are declared as strings: the feed
# sends decimal text and the typing step decides what parses.
ITEM_SCHEMA = T.StructType([
    T.StructField("id", S),
    T.StructField("snippet", T.StructType([
        T.StructField("publishedAt", S),
        T.StructField("channelId", S),
        T.StructField("title", S),
        T.StructField("channelTitle", S),
        T.StructField("categoryId", S),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", S),
        T.StructField("likeCount", S),
        T.StructField("commentCount", S),
    ])),
    T.StructField("contentDetails", T.StructType([
        T.StructField("duration", S),
        T.StructField("definition", S),
    ])),
])

CORRUPT = "_corrupt_record"

# A whole response document: list envelope, paging info or an API error.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("kind", S),
    T.StructField("etag", S),
    T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
    T.StructField("pageInfo", T.StructType([
        T.StructField("totalResults", L),
        T.StructField("resultsPerPage", L),
    ])),
    T.StructField("nextPageToken", S),
    T.StructField("error", T.StructType([
        T.StructField("code", L),
        T.StructField("message", S),
    ])),
])

# Flattened bronze row: document fields plus lineage columns.
DOCUMENT_COLUMNS = [
    ("kind", S), ("etag", S), ("items_json", S), ("page_total_results", L),
    ("page_results_per_page", L), ("next_page_token", S), ("error_code", L),
    ("error_message", S), (CORRUPT, S),
]
LINEAGE_COLUMNS = [
    ("_ingested_at", T.TimestampType()), ("_batch_date", S), ("_source_system", S),
    ("_layer", S),
]
BRONZE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in DOCUMENT_COLUMNS + LINEAGE_COLUMNS])

SILVER_SCHEMA = T.StructType([
    T.StructField("video_id", S),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("channel_id", S),
    T.StructField("video_title", S),
    T.StructField("channel_title", S),
    T.StructField("category_id", S),
    T.StructField("view_count", L),
    T.StructField("like_count", L),
    T.StructField("comment_count", L),
    T.StructField("duration", S),
    T.StructField("definition", S),
    T.StructField("published_year", T.IntegerType()),
    T.StructField("published_month", T.IntegerType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("_batch_date", S),
    T.StructField("_silver_processed_at", T.TimestampType()),
    T.StructField("_layer", S),
])
# Which videos each region listed on each day.
LISTING_SCHEMA = T.StructType([T.StructField("region", S)] + [SILVER_SCHEMA[name] for name in (
    "_batch_date", "video_id", "channel_id", "view_count", "like_count", "engagement_rate")])
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
SILVER_KEYS = ["video_id", "_batch_date"]

LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", S),
    T.StructField("batch_date", S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", S),
])

METRIC_SCHEMA = T.StructType([
    T.StructField("resource_id", S),
    T.StructField("metric", S),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", S),
    T.StructField("received_at", T.TimestampType()),
])

JOB_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", L),
    T.StructField("parent_run_id", L),
    T.StructField("job_name", S),
    T.StructField("task_key", S),
    T.StructField("batch_date", S),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("state", S),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("error_message", S),
])

TABLE_FILE_SCHEMA = T.StructType([
    T.StructField("path", S),
    T.StructField("store", S),
    T.StructField("table_name", S),
    T.StructField("partition", S),
    T.StructField("size_bytes", L),
    T.StructField("num_records", L),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
    T.StructField("tracked", T.BooleanType()),
])

# The six task keys of the daily job, in run order.
TASK_KEYS = ["fetch_trending", "land_raw", "bronze_ingest", "silver_transform",
             "gold_build", "optimize_tables"]

# Per-task time limits in seconds, and the limit of a whole job run.
TASK_LIMITS_S = {"bronze_ingest": 600, "silver_transform": 900, "gold_build": 600,
                 "optimize_tables": 600}
JOB_LIMIT_S = 3600
