"""URL filter: domain and path rules first, a character n-gram model for the rest.

The model is a logistic regression over hashed character n-grams of host and
path, fitted on a small table of labelled URLs. Both training and scoring stay
in the JVM, and scoring is a narrow step: no page is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.tables import read_table

# (host and path prefix, verdict). A rule covers its host and all subdomains.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

# Invented URLs with 1 for spam, gambling, adult, piracy and tracking sites.
LABELLED_URLS_SQL = """
SELECT host, path, CAST(label AS DOUBLE) AS label FROM VALUES
  ('www.casino-royal.example', '/en/bonus', 1), ('best-casino.example', '/en/12', 1),
  ('win-casino.example', '/play', 1), ('poker-win.example', '/de/3', 1),
  ('free-bets.example', '/en/44', 1), ('m.sport-bets.example', '/fr/8', 1),
  ('bets-today.example', '/es/91', 1), ('free-spins.example', '/slots', 1),
  ('cheap-pills.example', '/en/7', 1), ('www.pills-online.example', '/buy', 1),
  ('cheap-meds.example', '/de/15', 1), ('cheap-replica.example', '/watches', 1),
  ('spam-farm.example', '/en/1', 1), ('link-farm.example', '/fr/22', 1),
  ('blog.spam-links.example', '/en/5', 1), ('seo-farm.example', '/links', 1),
  ('ads-track.example', '/en/31', 1), ('track-click.example', '/r', 1),
  ('m.ads-server.example', '/es/2', 1), ('popup-ads.example', '/go', 1),
  ('adult-cams.example', '/en/18', 1), ('free-xxx.example', '/video', 1),
  ('free-movies-download.example', '/de/6', 1), ('crack-download.example', '/keygen', 1),
  ('payday-loans.example', '/en/9', 1), ('fast-loans.example', '/apply', 1),
  ('www.cityhall.example', '/en/news', 0), ('library.example', '/en/12', 0),
  ('blog.gardening.example', '/en/3', 0), ('www.university.example', '/de/44', 0),
  ('m.weather.example', '/fr/8', 0), ('recipes.example', '/es/91', 0),
  ('docs.software.example', '/guide', 0), ('www.museum.example', '/en/7', 0),
  ('health.example', '/de/15', 0), ('science.example', '/en/1', 0),
  ('history.example', '/fr/22', 0), ('blog.travel.example', '/en/5', 0),
  ('www.bookshop.example', '/en/31', 0), ('forum.example', '/es/2', 0),
  ('photos.example', '/en/18', 0), ('m.radio.example', '/de/6', 0),
  ('theatre.example', '/en/9', 0), ('www.school.example', '/en/60', 0),
  ('music.example', '/fr/71', 0), ('blog.kitchen.example', '/en/802', 0),
  ('www.hospital.example', '/es/5', 0), ('transport.example', '/de/630', 0),
  ('m.newspaper.example', '/en/414', 0), ('nature.example', '/en/977', 0),
  ('www.chess.example', '/fr/533', 0), ('blog.teacher.example', '/de/258', 0)
AS urls(host, path, label)
"""

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 14


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case.

    Empty for a null URL and for one without ``://``.
    """
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null where none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(slash + rule_path))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def character_ngrams(host: Column, path: Column) -> Column:
    """All n-grams of ``^host$`` and of the path, the two kept apart by a prefix."""
    def grams(text: Column, prefix: str, size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(prefix), F.substring(text, i, F.lit(size))))

    marked = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*[grams(marked, "h", n) for n in NGRAMS], *[grams(path, "p", n) for n in NGRAMS[:1]])


def _with_features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="ngrams", outputCol="features")
    return hashing.transform(urls.withColumn("ngrams", character_ngrams(F.col("host"), F.col("path")))).drop("ngrams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the n-gram model on rows (host, path, label); label 1 means block."""
    regression = LogisticRegression(regParam=0.01, maxIter=30)
    return regression.fit(_with_features(labelled).select("features", "label"))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, url: str = "url", key: str = "page_id",
               rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: key, host, path, rule, verdict and the model's block score.

    The rule's verdict wins; without a rule a score of 0.5 or more blocks.
    Null and malformed URLs have an empty host and path and get the model's
    verdict on those. Repeated rows are judged alike; other columns of
    ``pages`` are not read.
    """
    parts = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    scored = model.transform(_with_features(parts))
    block = vector_to_array("probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (scored.select("page_id", "host", "path", rule.alias("fit"), block.alias("block_score"))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce(F.col("fit.verdict"), F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"),
                    "block_score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL with the standard rules and the built-in labelled URLs."""
    model = train_url_model(spark.sql(LABELLED_URLS_SQL))
    return judge_urls(read_table(spark, folder, "pages"), model)
