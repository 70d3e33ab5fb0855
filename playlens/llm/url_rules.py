"""URL filtering by mined association rules and a short list of explicit rules.

FP-growth finds token combinations that go with unwanted pages among labelled
urls. Rules with enough support and confidence are put in an inverted index
under their rarest token; a url looks up its own tokens there and checks the
rest of each rule found.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.exact_dedup import LOWER, UPPER
from playlens.llm.frames import free_name
from playlens.sources.workspace import shared_dir

BLOCK, ALLOW = "block", "allow"
# Share of labelled urls that a rule's tokens and the unwanted mark must hold together, and of those with its tokens.
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.6
# Labelled urls that a rule must rest on at least, however few there are.
MIN_URLS = 10
# Explicit rules: host, path, verdict.
LISTED = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]
_UNWANTED = "\0unwanted"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def tokens_of(url: Column) -> Column:
    """Distinct lower-case words of a url; plain numbers are left out, as they name single pages."""
    words = F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit(r"[\p{L}\p{N}]*\p{L}[\p{L}\p{N}]*"), F.lit(0))
    return F.array_distinct(words)


def mine_rules(labelled: DataFrame, url_col: str = "url", unwanted_col: str = "unwanted",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules as ``tokens``, ``confidence`` and ``support``: urls with all tokens tend to be unwanted.

    At least ``MIN_URLS`` unwanted urls must hold a rule's tokens. Urls with a
    null label are left out. A rule is dropped when one with fewer
    of its tokens is at least as confident.
    """
    shared_dir(labelled.sparkSession)
    rows = labelled.where(F.col(f"`{unwanted_col}`").isNotNull())
    mark = F.when(F.col(f"`{unwanted_col}`"), F.array(F.lit(_UNWANTED))).otherwise(F.array().cast("array<string>"))
    items = rows.select(F.concat(tokens_of(F.col(f"`{url_col}`")), mark).alias("items")).checkpoint()
    support = min(1.0, max(min_support, MIN_URLS / max(1, items.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_UNWANTED))).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support").checkpoint()
    general = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("fewer"), F.col("confidence").alias("c"))
    longer = rules.select(F.explode("tokens").alias("token"), "tokens", "confidence")
    covered = longer.join(general, "token").where(
        (F.size("fewer") < F.size("tokens")) & (F.col("c") >= F.col("confidence"))
        & (F.size(F.array_except("fewer", "tokens")) == 0))
    return rules.join(covered.select("tokens").distinct(), "tokens", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``url`` and ``mined_rule`` (tokens of the most confident rule) of each distinct url that a rule fits."""
    distinct = urls.select(F.col(f"`{url_col}`").alias("url")).where("url is not null").distinct()
    words = distinct.select("url", tokens_of(F.col("url")).alias("words"))
    counts = words.select(F.explode("words").alias("token")).groupBy("token").agg(F.count("*").alias("urls"))
    posted = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    index = posted.groupBy("tokens", "confidence").agg(rarest)
    found = words.withColumn("token", F.explode("words")).join(index, "token").where(
        F.size(F.array_except("tokens", "words")) == 0)
    best = F.max_by(F.array_join("tokens", " "), F.struct("confidence", "tokens"))
    return found.groupBy("url").agg(best.alias("mined_rule"))


def listed_rule(host: Column, path: Column, listed: list[tuple[str, str, str]]) -> Column:
    """The longest explicit rule that fits, as struct<rule, verdict>, or null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(listed, key=lambda r: len(r[0] + r[1])):
        own = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        fits = F.when(own, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url",
          listed: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    The longest of the ``listed`` rules that fits host (subdomains included)
    and path decides; without one, a url is blocked if a mined rule matches and
    allowed otherwise. A null url has an empty host and path. All rows are kept.
    """
    url, fits = F.col(f"`{url_col}`"), free_name(pages, "_fits")
    result = ["host", "path", "rule", "verdict", "mined_rule"]
    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in result])
    matched = match_rules(kept, rules, url_col).withColumnRenamed("url", "_matched_url")
    joined = kept.join(matched, url == F.col("_matched_url"), "left").drop("_matched_url")
    parts = joined.withColumn("host", host_of(url)).withColumn("path", path_of(url))
    decided = parts.withColumn(fits, listed_rule(F.col("host"), F.col("path"), LISTED if listed is None else listed))
    mined = F.when(F.col("mined_rule").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return decided.withColumn("rule", F.col(fits)["rule"]).withColumn(
        "verdict", F.coalesce(F.col(fits)["verdict"], mined)).select(*kept.columns, *result)
