"""Item-to-item co-watching and a popularity baseline recommender.

Co-watching counts C = V'V, where V is the users-by-videos 0/1 matrix. A
join of plays with themselves on the user would emit every pair of videos of
every user (a shared studio account that played the whole catalogue alone
would emit millions of rows in one task). Instead the matrix is cut into blocks
of users and bands of videos. One task multiplies two bands of one block with
numpy, so its memory depends on the band width only, however many videos there
are, and a normal shuffle sums the partial products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from playlens.sources.workspace import shared_dir

# Users per block of the co-watching product, and per dense chunk inside a block.
USERS_PER_BLOCK = 50_000
USERS_PER_CHUNK = 4096
# Mean number of videos in a band; a task holds a product of two bands (32 MB).
VIDEOS_PER_BAND = 2048


def _band_product(pdf: pd.DataFrame) -> pd.DataFrame:
    """Common users of each video of one band with each video of another, within a block of users."""
    low = pdf["band"] == pdf["low"]
    high = pdf["band"] == pdf["high"]
    users, row = np.unique(pdf["user_id"].to_numpy(), return_inverse=True)
    sides = []
    for side in (low.to_numpy(), high.to_numpy()):
        videos, column = np.unique(pdf["v"].to_numpy()[side], return_inverse=True)
        sides.append((videos, row[side], column))
    (a_videos, a_row, a_col), (b_videos, b_row, b_col) = sides
    product = np.zeros((len(a_videos), len(b_videos)))
    for start in range(0, len(users), USERS_PER_CHUNK):
        chunks = []
        for videos, rows, columns in sides:
            here = (rows >= start) & (rows < start + USERS_PER_CHUNK)
            chunk = np.zeros((min(USERS_PER_CHUNK, len(users) - start), len(videos)), dtype=np.float32)
            chunk[rows[here] - start, columns[here]] = 1.0
            chunks.append(chunk)
        product += chunks[0].T @ chunks[1]
    a, b = np.nonzero(product)
    return pd.DataFrame({"a": a_videos[a], "b": b_videos[b], "co": product[a, b].round().astype("int64")})


def co_watch_counts(pairs: DataFrame, users_per_block: int = USERS_PER_BLOCK, videos_per_band: int = VIDEOS_PER_BAND
                    ) -> DataFrame:
    """(a, b, co_users) for videos a != b watched by at least one common user.

    ``pairs`` holds distinct (user_id, v). Each pair goes to every combination
    of its video's band with another one.
    """
    sizes = pairs.agg(F.approx_count_distinct("user_id").alias("users"), F.approx_count_distinct("v").alias("v")).first()
    # At least one block per core, so the product never runs in a single task.
    blocks = max(pairs.sparkSession.sparkContext.defaultParallelism, -(-sizes["users"] // users_per_block))
    bands = max(1, -(-sizes["v"] // videos_per_band))
    keyed = (pairs.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
             .withColumn("band", F.pmod(F.xxhash64("v"), F.lit(bands)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
             .withColumn("low", F.least("band", "other")).withColumn("high", F.greatest("band", "other")))
    half = (keyed.groupBy("block", "low", "high").applyInPandas(_band_product, "a long, b long, co long")
            .groupBy("a", "b").agg(F.sum("co").alias("co_users")).where(F.col("a") != F.col("b")))
    if bands == 1:
        return half
    # Two different bands were multiplied in one order only; within a band both orders are there.
    same = F.pmod(F.xxhash64("a"), F.lit(bands)) == F.pmod(F.xxhash64("b"), F.lit(bands))
    both = F.when(same, F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return half.select(F.explode(both).alias("p"), "co_users").select("p.a", "p.b", "co_users")


def co_watched_videos(plays: DataFrame, k: int = 10) -> DataFrame:
    """For each video, the k other videos most often watched by the same users."""
    shared_dir(plays.sparkSession)
    # The distinct (user, title) pairs feed the sizing steps and the product:
    # checkpoint them once so the plays are not recomputed for each.
    pairs0 = (plays.where(F.col("user_id").isNotNull() & F.col("video_name").isNotNull())
              .select("user_id", "video_name").distinct().checkpoint(eager=True))
    # The ids are checkpointed: they depend on how the titles are partitioned.
    index = broadcast_if_small(pairs0.select("video_name").distinct()
                               .withColumn("v", F.monotonically_increasing_id()).checkpoint(eager=True))
    pairs = pairs0.join(index, "video_name").select("user_id", "v")
    off = co_watch_counts(pairs)
    # Users per video: a small aggregate (one row per title), broadcast for both sides.
    users = broadcast_if_small(pairs.groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    na = users.select(F.col("v").alias("a"), F.col("n").alias("users_a"))
    nb = users.select(F.col("v").alias("b"), F.col("n").alias("users_b"))
    names_a = index.select(F.col("v").alias("a"), F.col("video_name").alias("video_a"))
    names_b = index.select(F.col("v").alias("b"), F.col("video_name").alias("video_b"))
    scored = (off.join(na, "a").join(nb, "b").join(names_a, "a").join(names_b, "b")
              .withColumn("jaccard", F.col("co_users") / (F.col("users_a") + F.col("users_b") - F.col("co_users"))))
    w = Window.partitionBy("video_a").orderBy(F.col("co_users").desc(), F.col("jaccard").desc(),
                                              F.col("video_b").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("video_a", "rank", "video_b", "co_users", "jaccard"))


def popular_unwatched(plays: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Per user: the k most played active classes of their favourite rhythm they never played.

    Classes are ranked once per rhythm. A user's answer lies within the
    first k + e ranks of that rhythm, e being the number of its classes the
    user already played, so exactly k + e candidates are generated per user
    and no user meets the whole catalogue.
    """
    known = plays.where(F.col("user_id").isNotNull())
    fav_w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("class_rhythms").asc())
    fav = (known.where(F.col("class_rhythms").isNotNull())
           .groupBy("user_id", "class_rhythms").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("_r", F.row_number().over(fav_w)).where(F.col("_r") == 1)
           .select("user_id", F.col("class_rhythms").alias("rhythm")))
    title_plays = (known.where(F.col("video_name").isNotNull())
                   .groupBy("video_name").agg(F.count(F.lit(1)).alias("class_plays")))
    active = catalog.where(F.col("active")).select("class_id", "video_name",
                                                  F.col("class_rhythms").alias("rhythm"))
    rank_w = Window.partitionBy("rhythm").orderBy(F.col("class_plays").desc(), F.col("class_id").asc())
    ranked = (active.join(title_plays, "video_name", "left")
              .withColumn("class_plays", F.coalesce("class_plays", F.lit(0)).cast("bigint"))
              .withColumn("crank", F.row_number().over(rank_w)))
    # One row per active class: the size check runs on the catalogue, not on the plays.
    if active.count() <= BROADCAST_MAX_ROWS:
        ranked = F.broadcast(ranked)
    watched = known.where(F.col("video_name").isNotNull()).select("user_id", "video_name").distinct()
    excluded = (watched.join(ranked.select("video_name", "rhythm"), "video_name")
                .join(fav, ["user_id", "rhythm"])
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("e")))
    cand = (fav.join(excluded, "user_id", "left")
            .select("user_id", "rhythm",
                    F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("e", F.lit(0)))).alias("crank"))
            .join(ranked, ["rhythm", "crank"])
            .join(watched, ["user_id", "video_name"], "left_anti"))
    w = Window.partitionBy("user_id").orderBy("crank")
    return (cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("user_id", "rank", "class_id", "class_plays"))
