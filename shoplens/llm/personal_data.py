"""Personal data in texts: patterns propose, checksums confirm, context scores.

Each kind has a pattern, a test of the matched text (digit counts, Luhn,
mod-97) and a score, which rises when a word such as "card" stands shortly
before the match.  Matches that fail the test or score under 0.5 are left
alone.  Everything runs on Spark's own string functions.

The patterns start only where a run of their characters starts and give
nothing back, so long runs of digits or letters take linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How many characters before a match are searched for context words.
CONTEXT = 40
#: Positions are gathered in blocks of this size, to keep long lists linear.
_BLOCK = 256


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _small_parts(hit: Column) -> Column:
    part = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"
    return F.forall(F.split(hit, r"\."), lambda p: p.rlike(part))


def _iban(hit: Column) -> Column:
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    left = F.aggregate(F.split(turned, ""), F.lit(0), step)
    return F.length(plain).between(15, 34) & (left == 1)


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # a text without it has no match
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str  # words that raise the score, as a pattern


BASE_KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda hit: F.lit(True), 0.7, "mail|contact",
    ),
    Kind(
        "ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _small_parts, 0.6, "ip|address|host|server",
    ),
    Kind(
        "card", "", r"[0-9](?:[ -]?[0-9])++",
        lambda hit: F.length(_digits(hit)).between(13, 19) & F.coalesce(F.call_function("luhn_check", _digits(hit)), F.lit(False)),
        0.6, "card|visa|payment",
    ),
    Kind(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda hit: F.length(_digits(hit)).between(9, 15), 0.6, "phone|call|tel|mobile",
    ),
)
ADDED_KINDS = (
    Kind(
        "iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _iban, 0.6, "iban|account|bank",
    ),
    Kind(
        "secret", "", r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
        lambda hit: F.lit(True), 0.3, "token|secret|key|password",
    ),
)


def _matches(text: Column, kind: Kind) -> Column:
    """Every match with the length of the gap before it and its score."""
    pattern = F.lit(kind.pattern)

    def describe(gap: Column, hit: Column) -> Column:
        near = F.lower(F.right(gap, F.lit(CONTEXT))).rlike(rf"\b(?:{kind.context})")
        score = F.when(hit.isNotNull() & kind.valid(hit), kind.score + F.when(near, 0.3).otherwise(0.0)).otherwise(0.0)
        return F.struct(gap.alias("gap"), hit.alias("hit"), score.alias("score"))

    return F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, 0), describe)


def _spans(text: Column, kind: Kind) -> Column:
    """Kind, start, end (exclusive) and score of each accepted match, in code points."""
    span = "struct<kind:string,start:int,end:int,score:double>"
    empty = F.array().cast(f"array<{span}>")
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("full"), empty.alias("open")
    )

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.coalesce(F.length(match["hit"]), F.lit(0))
        found = F.struct(
            F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), match["score"].alias("score")
        )
        more = F.when(match["score"] >= 0.5, F.concat(state["open"], F.array(found))).otherwise(state["open"])
        full = F.size(state["open"]) >= _BLOCK
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(state["full"], F.array(more))).otherwise(state["full"]).alias("full"),
            F.when(full, empty).otherwise(more).alias("open"),
        )

    finish = lambda state: F.concat(F.flatten(state["full"]), state["open"])
    found = F.aggregate(_matches(text, kind), start, step, finish)
    return F.when(text.contains(kind.hint), found).otherwise(empty) if kind.hint else found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end and score of each finding.

    Spans are ordered by kind, then start.  Null and empty texts have none.  A
    column named ``spans`` is replaced, all others are kept.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.concat(*(_spans(text, k) for k in BASE_KINDS + ADDED_KINDS)))


def redact(text: Column) -> Column:
    """The text with every finding replaced by its kind, such as ``<email>``.

    Kinds are replaced one after the other: secrets and accounts before the
    digits in them.  A null text stays null.
    """
    for kind in ADDED_KINDS + BASE_KINDS:
        # The lambda binds the text so far, which would otherwise be made anew at each use.
        text = F.transform(F.array(text), _masked(kind))[0]
    return text


def _masked(kind: Kind) -> Callable[[Column], Column]:
    shown = lambda m: F.when(m["score"] >= 0.5, f"<{kind.name}>").otherwise(F.coalesce(m["hit"], F.lit("")))
    pieces = lambda text: F.transform(_matches(text, kind), lambda m: F.concat(m["gap"], shown(m)))
    return lambda text: F.array_join(pieces(text), "")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    base = [k.name for k in BASE_KINDS]
    name = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_personal_data(docs).select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(F.array_join(F.transform(of(*base), name), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", name), ",").alias("spans"),
    )
