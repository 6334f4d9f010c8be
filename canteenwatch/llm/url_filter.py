"""Allow or block pages by their address.

Listed rules decide first. The other addresses are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses. Only DataFrame functions and the pipeline stages
of ``pyspark.ml`` are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host, start of the path). A rule holds for its host and all
# subdomains; the longest that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Training addresses, made up for this purpose: what a corpus should not hold
# (gambling, pills, adult pages, fakes, cracked software) and ordinary pages.
UNWANTED = (
    "casino-bonus.test/play", "free-casino.test/slots", "best-bets.test/odds/today", "bets-online.test/en/12",
    "free-bets.test/fr/3", "poker-bonus.test/join", "slots-jackpot.test/spin", "bet365-free.test/bonus",
    "cheap-pills.test/order", "pills-online.test/de/7", "cheap-meds.test/buy", "viagra-cheap.test/shop",
    "buy-pills.test/en/88", "diet-pills.test/free-trial", "xxx-videos.test/hot", "hot-xxx.test/cams",
    "adult-cams.test/live", "porn-tube.test/watch", "sexy-dates.test/join", "free-porn.test/en/5",
    "replica-watches.test/cheap", "cheap-replica.test/bags", "fake-rolex.test/buy", "crack-keys.test/download",
    "free-warez.test/full-crack", "keygen-free.test/serial", "payday-loans.test/fast-cash", "fast-loans.test/cash",
    "crypto-doubler.test/win", "win-prizes.test/claim-free",
)
ORDINARY = (
    "www.city-library.test/opening-hours", "news.harbour.test/2024/05/storm", "blog.gardener.test/en/78",
    "www.school.test/timetable", "docs.toolkit.test/install", "www.bakery.test/recipes/bread", "m.weather.test/de/41",
    "www.museum.test/fr/visit", "history.test/en/930", "blog.thanor.test/en/231", "www.reading.test/es/12",
    "science.test/articles/12", "www.university.test/courses", "thereon.test/en/770", "shertion.test/de/606",
    "www.hospital.test/contact", "forum.cyclists.test/thread/5521", "wiki.birds.test/heron", "enterior.test/fr/735",
    "www.townhall.test/minutes/2023", "maps.test/route/44", "blog.onder.test/en/912", "ingther.test/en/48",
    "www.orchestra.test/season", "m.trains.test/en/216", "www.theatre.test/de/20", "code.test/project/readme",
    "weather.test/en/27", "www.letters.test/fr/542", "m.thether.test/en/680",
)
N_FEATURES = 1 << 14
GRAM_SIZES = (3, 4)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, the path from there to the next ``?``, ``#`` or the end. Both are empty
    when the address is null or has no ``://``.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)://(.*)", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null fields where none does."""
    decided = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        decided = F.when(fits, found) if decided is None else decided.when(fits, found)
    return decided


def _runs(chars: Column, size: int, mark: str) -> Column:
    """Every run of ``size`` characters, marked with the part of the address it comes from."""
    n_runs = F.greatest(F.size(chars) - size + 1, F.lit(0))
    shifted = F.arrays_zip(*[F.slice(chars, start + 1, n_runs).alias(f"c{start}") for start in range(size)])
    return F.transform(shifted, lambda run: F.concat(F.lit(mark), *[run[f"c{i}"] for i in range(size)]))


def url_grams(host: Column, path: Column) -> Column:
    """The features of an address; its host stands between ``.`` marks."""
    marked_host = F.split(F.concat(F.lit("."), host, F.lit(".")), "")
    return F.concat(*[_runs(marked_host, size, "h") for size in GRAM_SIZES],
                    *[_runs(F.split(path, ""), size, "p") for size in GRAM_SIZES])


def train_url_model(spark: SparkSession, unwanted: Iterable[str] = UNWANTED,
                    ordinary: Iterable[str] = ORDINARY) -> PipelineModel:
    """Fit the regression on addresses written as host and path."""
    rows = [(f"http://{url}", label) for label, urls in ((1.0, unwanted), (0.0, ordinary)) for url in urls]
    labelled = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    features = labelled.select("label", url_grams(*host_and_path(F.col("url"))).alias("grams"))
    return Pipeline(stages=[
        HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(features)


def judge_urls(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """Verdict on the ``url`` of every row of ``pages``, repeated rows included.

    Columns: page_id, host, path, rule (null where none fits), verdict
    (``allow`` or ``block``). A null or unusable address has an empty host and
    path; with nothing to judge it by, it is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path")))
    judged = model.transform(ruled.withColumn("grams", url_grams(F.col("host"), F.col("path"))))
    unwanted = (F.col("prediction") == 1.0) & (F.col("host") != "")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        F.col("found.verdict"), F.when(unwanted, "block").otherwise("allow")).alias("verdict"))
