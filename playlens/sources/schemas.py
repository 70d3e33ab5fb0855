"""Declared schemas of the input tables.

Reading with a declared schema avoids inference and lets a job fail early
when a source loses a column or changes its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

VIDEO_WATCHED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_country", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("user_gender_identity", T.StringType()),
    T.StructField("user_class_per_week_goal", T.DoubleType()),
    T.StructField("video_name", T.StringType()),
    T.StructField("video_length_min", T.DoubleType()),
    T.StructField("video_watched_percentage", T.DoubleType()),
    T.StructField("video_rating", T.DoubleType()),
    T.StructField("class_rhythms", T.StringType()),
    T.StructField("class_intensity", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

APP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("video_name", T.StringType()),
    T.StructField("properties", T.StringType()),
])

REC_IMPRESSIONS = T.StructType([
    T.StructField("impression_id", T.LongType()),
    T.StructField("served_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("class_id", T.LongType()),
    T.StructField("slate_position", T.IntegerType()),
    T.StructField("surface", T.StringType()),
    T.StructField("model_version", T.StringType()),
])

REC_CLICKS = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("impression_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("clicked_at", T.TimestampNTZType()),
])

CLASS_CATALOG = T.StructType([
    T.StructField("class_id", T.LongType()),
    T.StructField("video_name", T.StringType()),
    T.StructField("class_rhythms", T.StringType()),
    T.StructField("class_intensity", T.StringType()),
    T.StructField("video_length_min", T.DoubleType()),
    T.StructField("instructor_code", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

MEMBERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender_identity", T.StringType()),
    T.StructField("class_per_week_goal", T.DoubleType()),
    T.StructField("plan", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

MEMBER_UPDATES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender_identity", T.StringType()),
    T.StructField("class_per_week_goal", T.DoubleType()),
    T.StructField("plan", T.StringType()),
])

TABLES = {
    "video_watched": VIDEO_WATCHED,
    "app_events": APP_EVENTS,
    "rec_impressions": REC_IMPRESSIONS,
    "rec_clicks": REC_CLICKS,
    "class_catalog": CLASS_CATALOG,
    "members": MEMBERS,
    "member_updates": MEMBER_UPDATES,
}
