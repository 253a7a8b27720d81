"""Judge page addresses by stated rules, and by a learned model where no rule fits.

The model is logistic regression on hashed character sequences of host and path.
It is trained from a small table of labelled addresses and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table

GRAM_CHARACTERS = 4
COLUMNS = 4096


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, where the path starts as stated."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Made-up addresses in the style of pages worth reading, and of advertising, gambling,
# pharmacy spam, adult content and downloads that are not.
ALLOWED = (
    "www.cityherald.example.org/en/2021/council-vote", "blog.gardening.example.net/de/314.html",
    "docs.library.example.org/guide/install", "m.travelnotes.example.org/fr/1520",
    "www.science-weekly.example.net/articles/77", "history.example.edu/es/museum/12/",
    "recipes.example.org/soup/9120.html", "www.weather.example.net/en/8400/", "forum.cycling.example.org/de/665",
    "lectures.example.edu/physics/3", "www.localnews.example.net/it/91", "wiki.example.org/en/ocean",
    "blog.mountain.example.org/en/505", "theatre.example.net/de/17", "www.townhall.example.org/fr/2204.html",
    "m.therapist.example.net/en/41", "www.other.example.org/es/3006/", "blog.nation.example.net/en/7",
)
BLOCKED = (
    "www.free-casino.example.net/slots", "m.best-bets.example.net/odds/7", "www.pills-online.example.net/order",
    "m.ads-click.example.net/banner/4", "tracker-ads.example.org/pixel", "www.xxx-cams.example.net/live",
    "adult-cams.example.org/en/60", "free-win.example.net/prize/claim", "www.crack-download.example.org/keygen",
    "payday-loans.example.net/apply", "casino-bonus.example.org/de/8.html", "adult-videos.example.net/de/4",
    "m.adult-chat.example.org/en/2", "spam-links.example.org/en/31", "www.spam-mail.example.net/de/6.html",
    "link-farm.example.net/en/8", "poker-win.example.net/fr/12", "cheap-replica.example.org/watches",
    "www.click-ads.example.net/track/3",
)


def host_of(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(host: Column, path: Column) -> Column:
    """Character sequences of ``^host/path$``, with all digits alike."""
    whole = F.regexp_replace(F.concat(F.lit("^"), host, path, F.lit("$")), "[0-9]+", "0")
    starts = F.sequence(F.lit(1), F.greatest(F.length(whole) - (GRAM_CHARACTERS - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.substring(whole, i, GRAM_CHARACTERS))


def _features(pages: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=COLUMNS, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(pages.withColumn("grams", _grams(F.col("host"), F.col("path"))))


def train_url_model(
    spark: SparkSession, allowed: Sequence[str] = ALLOWED, blocked: Sequence[str] = BLOCKED
) -> LogisticRegressionModel:
    """Fit on addresses written as host and path, without scheme."""
    rows = [(f"http://{url}", 0.0) for url in allowed] + [(f"http://{url}", 1.0) for url in blocked]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    parts = table.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return LogisticRegression(regParam=0.001, standardization=False, maxIter=50).fit(_features(parts))


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """One row per row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict, block_score``.

    The longest rule that fits decides, else the model.  An address that is null or
    has no ``://`` has an empty host and path, fits no rule and is left to the
    model.  Other columns are ignored and repeated rows are judged alike.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(_features(parts))
    score = vector_to_array("probability")[1]
    rule = F.lit(None).cast("string")
    verdict = F.when(score >= 0.5, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        inside = (F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")
        fits = inside & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), score.alias("block_score")
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the addresses of all pages."""
    return judge_urls(corpus_table(spark, data_dir, "pages"), train_url_model(spark))
