"""Judging URLs by listed rules, and by a model of host and path where no rule applies.

The model is a logistic regression on hashed character n-grams, trained from the small table
below, so it recognises unwanted sites by how they are named.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Examples for training, all invented: hosts of unwanted sites and of ordinary ones.
BLOCKED_HOSTS = """
casino-win casino-royal bigcasino onlinecasino poker-night pokerstar-bonus slots-free slot-machine free-bets
best-bets sportsbets betting-tips bet-now cheap-pills pills-online diet-pills pharmacy-cheap cheap-meds viagra-shop
adult-x adult-video adultchat xxx-videos xxx-cams porn-tube freeporn hot-singles sexy-cams escort-girls
win-money easy-money fast-cash payday-loans loan-today crypto-doubler free-iphone prize-winner lottery-win
replica-watches fake-bags hacked-accounts cracked-games torrent-warez keygen-free
spam-site spamlinks link-farm ad-tracker ads-server click-track popup-ads
""".split()
ORDINARY_HOSTS = """
news dailynews weather library university school museum city-council travel-guide recipes cooking garden
science-journal history-archive openmaps music-review bookstore hospital railway football-club photo-gallery
knitting-circle birdwatch mountain-hiking language-course dictionary encyclopedia forum developer-docs
the-herald morning-post green-energy local-bakery orchestra theatre astronomy chess-club cycling charity
thenation theother thereto theirs whether shining thing another mother weather-station
habitat thermostat hat-shop whatsnew that-was-then ontheroad
""".split()
NGRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and the paths below a prefix."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return f"{self.host}{self.path}"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``: ``(rule, verdict)``, or null."""
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                      F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: len(str(r)), reverse=True)]
    return F.coalesce(*fitting)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model to ``(host, path, label)``, 1 standing for unwanted."""
    grams = [NGram(n=n, inputCol="characters", outputCol=f"grams{n}") for n in NGRAM_SIZES]
    first = Pipeline(stages=grams)
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashing, regression]).fit(_grams(first.fit(examples), examples))


def _grams(ngrams: PipelineModel, urls: DataFrame) -> DataFrame:
    name = F.concat(F.lit("^"), F.regexp_replace("host", r"^(www|m|blog)\.", ""), F.col("path"), F.lit("$"))
    characters = F.array_remove(F.split(name, ""), "")
    grams = F.concat(*[f"grams{n}" for n in NGRAM_SIZES])
    return ngrams.transform(urls.withColumn("characters", characters)).withColumn("grams", grams)


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in examples under several endings and paths, so that these carry no weight."""
    rows = [(f"{host}.example.{ending}", path, label)
            for hosts, label in ((BLOCKED_HOSTS, 1.0), (ORDINARY_HOSTS, 0.0)) for host in hosts
            for ending, path in (("com", "/en/1024"), ("net", "/de/77.html"), ("org", "/fr/5301/"), ("com", ""))]
    return spark.createDataFrame(rows, "host string, path string, label double")


def judge_urls(pages: DataFrame, rules: list[UrlRule], examples: DataFrame, id: str = "page_id",
               url: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row; ``rule`` is null where the model decides.

    A null URL and one without ``://`` have an empty host and path.
    """
    model = train(examples)
    ngrams = Pipeline(stages=[NGram(n=n, inputCol="characters", outputCol=f"grams{n}") for n in NGRAM_SIZES]).fit(examples)
    parts = pages.select(F.col(id).alias("_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = model.transform(_grams(ngrams, parts)).withColumn("ruled", matching_rule(rules))
    unwanted = F.when(F.get(vector_to_array("probability"), 1) >= 0.5, "block").otherwise("allow")
    return scored.select(F.col("_id").alias(id), "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", unwanted).alias("verdict"))
