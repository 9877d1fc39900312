"""Decisions on URLs: fixed rules first, else a classifier on the characters of host and path.

The classifier is a logistic regression on hashed character n-grams.  It is
trained from a small table of labelled URLs, so it can be fitted again whenever
someone adds examples.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
#: Lengths of the n-grams.
LENGTHS = (4, 5, 6)

#: How much more common wanted URLs are taken to be: one that looks like no example is allowed.
WANTED_WEIGHT = 15.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in the names of sites and sections that a text corpus does without, and of such that it wants.
UNWANTED = """ads adserver track tracker tracking click banner popup affiliate casino poker bet bets free betting slots jackpot lottery win bonus
spam farm seo links cheap pills viagra pharma replica loan payday crypto xxx adult porn sex cam escort nude dating warez crack torrent
keygen phishing malware free-money clickbait""".split()
WANTED = """news blog wiki docs library museum university school science research journal history garden kitchen travel health weather
music book review forum help support city council sports press magazine archive law art film nature energy market tech code data
learn story family thing
cooking walking building training reading painting fishing hiking swimming writing""".split()


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def example_urls(spark: SparkSession) -> DataFrame:
    """Labelled URLs (``host``, ``path``, ``label`` 1 for block) put together from the word lists above."""
    shapes = ["www.{0}.example.com", "{0}-{1}.example.net", "m.{1}{0}.example.org", "{0}.{1}.example.com", "blog.{0}-{1}.example.org"]
    sections = ["/en/{n}", "/de/{n}.html", "/fr/{n}/", "/{n}", "/es/{0}/{n}"]
    rows = []
    for label, words in ((1, UNWANTED), (0, WANTED)):
        for i, word in enumerate(words):
            for j, shape in enumerate(shapes):
                other = words[(i * 7 + j + 1) % len(words)]
                path = sections[(i + j) % len(sections)].format(word, n=37 * i + 411 * j)
                rows.append((shape.format(word, other), path, label))
    return spark.createDataFrame(rows, "host string, path string, label int")


def _with_features(urls: DataFrame) -> DataFrame:
    """``urls`` with the hashed character n-grams of the host, without ``www.``, ``m.`` and its last part, and of the path."""
    name = F.regexp_replace("host", r"^(?:www|m)\.|\.[^.]*$", "")
    text = F.concat(F.lit("."), name, F.regexp_replace("path", r"[0-9]+", "0"))
    grams = F.concat(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in LENGTHS))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", grams)).drop("_grams")


def train_url_model(examples: DataFrame) -> LogisticRegressionModel:
    """A logistic regression on ``host``, ``path`` and ``label`` (1: block); rows with a NULL are left out."""
    examples = examples.where("host IS NOT NULL AND path IS NOT NULL AND label IN (0, 1)")
    examples = examples.select("host", "path", F.col("label").cast("double").alias("label"))
    examples = examples.withColumn("weight", F.when(F.col("label") == 0, WANTED_WEIGHT).otherwise(1.0))
    return LogisticRegression(featuresCol="_features", weightCol="weight", regParam=0.002, maxIter=40, standardization=False).fit(
        _with_features(examples)
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: LogisticRegressionModel) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided (or NULL), ``score`` and ``verdict`` (allow or block).

    ``rules`` are pairs of a verdict and a host with the start of a path, like
    ``("block", "example.org/es/")``.  A rule holds for its host and all hosts
    below it; the longest that fits wins.  Otherwise a score of 0.5 or more
    blocks.  A URL that is NULL or has no ``://`` has an empty host and path and is
    judged by the classifier like any other.  Columns of these names are replaced.
    """
    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    rule = verdict = F.lit(None).cast("string")
    for decision, place in sorted(rules, key=lambda x: len(x[1])):
        host, _, start = place.partition("/")
        own = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(f"/{start}")
        rule, verdict = F.when(own, F.lit(place)).otherwise(rule), F.when(own, F.lit(decision)).otherwise(verdict)
    judged = _with_features(pages.drop("score").withColumn("rule", rule).withColumn("_ruled", verdict))
    judged = model.setProbabilityCol("_chance").setRawPredictionCol("").setPredictionCol("").transform(judged)
    judged = judged.withColumn("score", F.get(vector_to_array("_chance"), 1))
    verdict = F.coalesce("_ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).drop("_features", "_chance", "_ruled")
