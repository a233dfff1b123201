"""Allow or block URLs by rules, and by a learned judgement where no rule fits.

The judgement is a logistic regression on hashed runs of characters of
host and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.llm.common import UPPER

#: Rules as (host, path, verdict); a rule covers the host's subdomains too.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Site names worth reading, and names of advertising, tracking, gambling, adult, pharmacy and scam sites.
GOOD_SITES = """
action another anthology astronomy attention bakery birds brother catalogue chess city climate council docs earth
education election fiction forest forum garden geography harbour health history island journal kitchen leather
lecture lesson library literature mathematics mother motion museum music nation news northern notes nutrition ocean
orchestra other photography physics poetry question railway rather recipes school science season short southern
station stories teacher theatre theory thermal thesis thirteen thought together tradition travel university village
weather whether wiki within writing
""".split()
BAD_SITES = """
ads ads-server ads-click my-ads track tracker ad-tracking click-track adclick popads banner-ads affiliate-offers
casino casino-bonus online-casino slots-win poker-win bets sports-bets daily-bets free-spins jackpot-win
adult adult-chat adult-movies porn free-porn xxx xxx-videos sex-cams escort-girls
pills diet-pills cheap-meds buy-viagra discount-pills cheap-watches replica-bags cheap-loans payday-loans fast-cash
free-crack keygen warez-download free-ringtones login-verify account-update seo-links spam-links free-gift
""".split()
#: Addresses in which every site name is shown, so that only the name tells the classes apart.
ADDRESSES = ("https://{}.example.com/en/101", "http://www.{}.example.net/de/7340.html", "https://m.{}.example.net/fr/58?page=2",
             "https://blog.{}.example.com/es/9216/", "http://{}.example.org/en/44027#top")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, pattern, 1), UPPER, UPPER.lower()),
            F.regexp_extract(url, pattern, 2))


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict, or null."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for name, start, verdict in rules]
    return F.greatest(*fits, F.lit(None), F.lit(None)) if fits else F.lit(None)


def _features(host: Column, path: Column) -> Column:
    """Runs of 3 to 5 characters of both parts, marked by the part they come from."""
    grams = [F.transform(F.regexp_extract_all(F.concat(F.lit("^"), part, F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))"), 1),
                         lambda gram, mark=mark: F.concat(F.lit(mark), gram))
             for mark, part in (("h", host), ("p", path)) for n in (3, 4, 5)]
    return F.concat(*grams)


def _hashed(df: DataFrame, size: int) -> DataFrame:
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=size, binary=True)
    return hashing.transform(df.withColumn("_grams", _features(F.col("_host"), F.col("_path"))))


def train(labelled: DataFrame, size: int = 1 << 16, strength: float = 0.03) -> LogisticRegressionModel:
    """Fit the judgement on labelled URLs (url, blocked 0 or 1); the table should be small."""
    host, path = url_parts(F.col("url"))
    rows = _hashed(labelled.select(host.alias("_host"), path.alias("_path"), F.col("blocked").cast("double")), size)
    return LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=strength, maxIter=60).fit(rows)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs."""
    rows = [(address.format(site), blocked) for blocked, sites in enumerate((GOOD_SITES, BAD_SITES))
            for site in sites for address in ADDRESSES]
    return spark.createDataFrame(rows, "url string, blocked int")


def judge(pages: DataFrame, labelled: DataFrame, rules=RULES, id_col: str = "page_id") -> DataFrame:
    """Judge every page's URL.

    Returns one row per page: the id, host, path, rule (the longest that fits,
    else null), verdict (the rule's, else the model's) and block_score (the
    model's probability of blocking). Of rules of equal length the later one by
    name wins. A null URL or one without ``://`` has an empty host and path and
    is judged by the model. Only the id and ``url`` are read.
    """
    model = train(labelled)
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(id_col), host.alias("_host"), path.alias("_path"))
    scored = model.transform(_hashed(parts, model.numFeatures))
    score = vector_to_array("probability")[1]
    rule = matching_rule(F.col("_host"), F.col("_path"), rules)
    return (scored.select(id_col, "_host", "_path", score.alias("block_score"), rule.alias("_rule"))
            .select(id_col, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict"), "block_score"))
