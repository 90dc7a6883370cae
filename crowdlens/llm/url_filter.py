"""URL filtering by listed host and path prefixes.

A rule names a host and a path; it fits every URL on that host or one of its
subdomains whose path starts with the rule's. Each URL is turned into the
canonical keys under which a rule could list it (host suffix and path
prefix), a blocked Bloom filter of the listed keys passes the possible hits,
and an exact join with the list removes the false positives. The filter has
a fixed size, so only possible hits are ever shuffled, however long the list.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.bloom import blocked_filter, might_contain

# (verdict, host, path) of the crawl's standing rules.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FILTER_BLOCKS = 1 << 15
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL in lower case (A-Z only); empty without ``://`` or for null."""
    host = F.regexp_extract(url, _AFTER_SCHEME, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", keep: Sequence[str] = (),
               default: str = "allow", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row per row of ``urls``: the ``keep`` columns, host, path, rule, verdict.

    ``rules`` has verdict, host and path. Of all rules that fit, the one with
    the longest text (host and path together) decides, then the longest host,
    and ``block`` wins over ``allow`` if a rule is listed with both. URLs that
    no rule fits, null and malformed ones included, get ``default`` and a null
    rule. Repeated rows are judged each on their own; an empty table gives an
    empty result.
    """
    listed = rules.select(F.lower("host").alias("_host"), F.col("path").alias("_path"),
                          F.col("verdict").alias("_verdict"))
    listed = (listed.where("_host IS NOT NULL AND _path IS NOT NULL")
              .groupBy("_host", "_path").agg(F.max("_verdict").alias("_verdict")))
    # The distinct shapes (labels in the host, length of the path) are few:
    # host names have at most 127 labels, and rule paths are short.
    shapes = [tuple(r) for r in listed.select(F.size(F.split("_host", r"\.")), F.length("_path"))
              .distinct().collect()]
    pages = urls.select(F.monotonically_increasing_id().alias("_row"),
                        F.struct(*[F.col(c) for c in keep]).alias("_keep") if keep else F.lit(None).alias("_keep"),
                        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    key = F.xxhash64("_host", "_path")
    bits = blocked_filter(listed, key, blocks)
    candidates = [F.struct(F.substring_index("host", ".", -labels).alias("_host"),
                           F.substring("path", 1, length).alias("_path")) for labels, length in shapes]
    none = F.array().cast("array<struct<_host:string,_path:string>>")
    spread = pages.withColumn("_at", F.explode(F.array_distinct(F.array(*candidates)) if candidates else none))
    hits = (spread.select("_row", "_at.*").where(might_contain(bits, key, blocks))
            .join(listed, ["_host", "_path"])
            .groupBy("_row").agg(F.max(F.struct(
                (F.length("_host") + F.length("_path")).alias("size"), F.length("_host").alias("host_size"),
                F.concat("_host", "_path").alias("rule"), F.col("_verdict").alias("verdict"))).alias("_best")))
    return (pages.join(hits, "_row", "left")
            .select(*[F.col("_keep")[c].alias(c) for c in keep], "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL by the crawl's standing rules."""
    rules = spark.createDataFrame(list(CRAWL_RULES), "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules, keep=["page_id"])
