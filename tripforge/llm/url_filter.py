"""Judge web addresses: rules for hosts and paths first, a learned model for all other addresses.

The model is a logistic regression over hashed character n-grams of host and path. It is
trained from a small table of labelled addresses and then applied as a plain column
expression, so a crawl of any size is judged in one pass without a shuffle.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4)          # characters in an n-gram
FEATURES = 4096         # n-grams are hashed to so many weights
REGULARISATION = 0.01
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit(f".{self.host}"))) & F.startswith(path, F.lit(self.path))


@dataclass(frozen=True)
class Model:
    weights: list
    bias: float


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, in small ASCII letters; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def features(host: Column, path: Column) -> Column:
    """Numbers below ``FEATURES``, one for each distinct hashed n-gram. The marks around the host make its ends count."""
    address = F.concat(F.lit("^"), host, F.lit("$"), path)
    grams = [F.regexp_extract_all(address, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAMS]
    return F.array_distinct(F.transform(F.concat(*grams), lambda gram: F.pmod(F.xxhash64(gram), F.lit(FEATURES)).cast("int")))


def train(labelled: DataFrame) -> Model:
    """Fit the model on ``labelled`` (url, blocked 0 or 1).

    Rows without a label are passed over, and repeated rows count once. Unless both labels occur there is nothing to
    tell apart, and the model blocks no address.
    """
    rows = labelled.filter("blocked in (0, 1)")
    if rows.select("blocked").distinct().count() < 2:
        return Model([0.0] * FEATURES, 0.0)
    held = features(host_of(F.col("url")), path_of(F.col("url")))
    examples = rows.select(F.col("blocked").cast("double").alias("label"), held.alias("held")).distinct()
    marks = F.transform(F.sequence(F.lit(0), F.lit(FEATURES - 1)), lambda k: F.array_contains("held", k).cast("double"))
    fitted = LogisticRegression(regParam=REGULARISATION, standardization=False).fit(
        examples.select("label", array_to_vector(marks).alias("features")))
    return Model(fitted.coefficients.toArray().tolist(), fitted.intercept)


def margin(model: Model, host: Column, path: Column) -> Column:
    """The model's log-odds that an address is to be blocked."""
    weights = F.split(F.lit(",".join(map(repr, model.weights))), ",").cast("array<double>")     # one constant in the plan
    return F.aggregate(features(host, path), F.lit(model.bias), lambda total, k: total + F.get(weights, k))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every row of ``pages`` by its address.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule that decided, else
    null), ``verdict`` and ``margin``, the model's log-odds. Of several rules that fit,
    the longest decides. Null urls and those without ``://`` have an empty host and path, so only
    the model judges them. Repeated rows are judged alike.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule.host, rule.path))
    decided = F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"),
                         *[F.when(rule.fits(host, path), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
                           for rule in longest_first])
    scored = parts.withColumn("decided", decided).withColumn("margin", margin(train(labelled), host, path))
    learned = F.when(F.col("margin") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", learned).alias("verdict"), "margin")
