"""URL verdicts by stated rules and, beyond them, by a character language model.

URLs that the rules accept or reject train one variable-order Markov model
each.  A character's probability after a context mixes its share there with
its probability after the next shorter context, down to an even chance.  A URL
without rule is judged by the mean log-likelihood difference of its
characters, each taken at the longest context known, against a threshold
calibrated on the training URLs.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import carries_columns
from shoplens.storage import staged

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Longest context, in characters.
ORDER = 4
#: About how many distinct windows of characters are broadcast at once.
PART_ROWS = 1 << 18
#: Weight of the shorter context's probability, as a number of observations.
_PRIOR = 2.0


def split_url(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_substr(rest, F.lit("^[^/?#]+")), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(fits & F.col("path").startswith(slash + path), rule).otherwise(found)
    return found


def _letters(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url``: itself as ``c0``, those before as
    ``c1``, ``c2``, ...; empty strings stand before the start."""
    chars = F.split("url", "")
    shifted = (F.concat(F.array_repeat(F.lit(""), k), chars).alias(f"c{k}") for k in range(ORDER + 1))
    known = urls.where(F.length("url") > 0)
    return known.select("*", F.inline(F.arrays_zip(*shifted))).where(F.col("c0").isNotNull())


def _gram(order: int) -> Column:
    """Hash of a character after its last ``order`` characters."""
    return F.xxhash64(*(f"c{k}" for k in range(order, -1, -1)))


def train(urls: DataFrame) -> DataFrame:
    """The log ratio of both models for each ``gram`` seen.

    ``urls`` has ``url`` and ``accepted`` (boolean).
    """
    def pair(order: int) -> Column:
        context = F.xxhash64(F.lit(order), *(f"c{k}" for k in range(order, 0, -1)))
        shorter = _gram(order - 1) if order else F.lit(0).cast("long")
        return F.struct(
            F.lit(order).alias("order"), _gram(order).alias("gram"), context.alias("context"), shorter.alias("shorter")
        )

    counts = (
        _letters(urls)
        .select("accepted", F.inline(F.array(*(pair(k) for k in range(ORDER + 1)))))
        .groupBy("order", "gram", "context", "shorter")
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    )
    counts = staged(counts, "url-grams")
    totals = counts.groupBy("order", "context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    seen = counts.join(totals, ["order", "context"])
    chance = lambda n, total, prior: (F.col(n) + _PRIOR * prior) / (F.col(total) + _PRIOR)
    known = None
    for k in range(ORDER + 1):
        here = seen.where(F.col("order") == k)
        if known is None:
            here = here.withColumns({"p": F.lit(1 / 256), "q": F.lit(1 / 256)})
        else:
            shorter = known.select(F.col("gram").alias("shorter"), F.col("good_p").alias("p"), F.col("bad_p").alias("q"))
            here = here.join(shorter, "shorter")
        known = here.select(
            "gram",
            chance("good", "all_good", F.col("p")).alias("good_p"),
            chance("bad", "all_bad", F.col("q")).alias("bad_p"),
        )
        every = known if k == 0 else every.unionAll(known)
    return staged(every.select("gram", F.log(F.col("good_p") / F.col("bad_p")).alias("ratio")), "url-model")


def _window_ratios(letters: DataFrame, model: DataFrame) -> DataFrame:
    """Each distinct ``window``, a character after the longest context, with the
    ratio at the longest context known."""
    grams = F.array(*(_gram(k) for k in range(ORDER + 1)))
    windows = letters.select(*(f"c{k}" for k in range(ORDER + 1))).distinct()
    return (
        windows.select(_gram(ORDER).alias("window"), F.posexplode(grams).alias("order", "gram"))
        .join(model, "gram", "left")
        .groupBy("window")
        .agg(F.max_by("ratio", F.when(F.col("ratio").isNotNull(), F.col("order"))).alias("ratio"))
        .select("window", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))
    )


def mean_ratios(urls: DataFrame, model: DataFrame) -> DataFrame:
    """The distinct non-empty ``url`` values with their mean log ratio.

    The windows' ratios are broadcast in parts of bounded size, one after the
    other; each part adds its share to the sums of the URLs.
    """
    letters = _letters(urls.select("url").distinct())
    windows = staged(_window_ratios(letters, model), "url-windows")
    parts = -(-windows.count() // PART_ROWS) or 1
    own = letters.select("url", _gram(ORDER).alias("window"))
    sums = None
    for part in range(parts):
        table = windows.where(F.pmod("window", F.lit(parts)) == part)
        found = own.join(F.broadcast(table), "window").groupBy("url").agg(F.sum("ratio").alias("sum"), F.count("*").alias("n"))
        found = staged(found, "url-sums") if parts > 1 else found
        sums = found if sums is None else sums.unionAll(found)
    if parts > 1:
        sums = sums.groupBy("url").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    return sums.select("url", (F.col("sum") / F.col("n")).alias("ratio"))


@carries_columns("url")
def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``ratio`` and ``verdict``.

    The longest fitting rule decides; ``ratio`` is the model's view of every
    URL.  Without rule a URL is allowed if its ratio reaches the middle between
    the mean ratios of accepted and rejected URLs.  URLs without host and path
    are allowed, and so are all undecided ones if either kind of training URL
    is missing.  Columns of these names are replaced.
    """
    host, path = split_url("url")
    known = pages.withColumns({"host": host, "path": path})
    known = known.withColumn("rule", matching_rule(rules))
    stated = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        stated = F.when(F.col("rule") == rule, verdict).otherwise(stated)
    known = known.withColumn("_verdict", stated).withColumn("_judged", F.concat("host", "path"))
    marked = known.where(F.col("rule").isNotNull()).select(
        F.col("_judged").alias("url"), (F.col("_verdict") == "allow").alias("accepted")
    )
    ratios = staged(mean_ratios(known.select(F.col("_judged").alias("url")), train(marked)), "url-ratios")
    centres = marked.join(ratios, "url").groupBy("accepted").agg(F.avg("ratio")).collect()
    threshold = sum(mean for _, mean in centres) / 2 if len(centres) == 2 else float("-inf")
    passes = F.coalesce(F.col("ratio"), F.lit(float("inf"))) >= threshold
    return (
        known.join(ratios.withColumnRenamed("url", "_judged"), "_judged", "left")
        .withColumn("verdict", F.coalesce("_verdict", F.when(passes, "allow").otherwise("block")))
        .drop("_judged", "_verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "ratio")
