"""Secrets in text, found through a trigram index and verified by regular expressions.

Every rule's pattern is reduced to a Boolean query over the three-letter
sequences any match must hold. The index lists, for the trigrams that the
rules ask for, the documents whose lower-cased text holds them. Intersecting
its postings leaves few candidates for the expensive patterns; rules without a
mandatory trigram scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import once, row_key, table

SPANS = "array<struct<start:bigint,end:bigint>>"
# Characters of a text's blocks when pieces are cut from it.
BLOCK = 4096


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and do not overlap; those whose ``group`` is too short are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """The trigram query of a pattern: every match holds all trigrams of at least one set.

    An empty set means that some match needs no trigram, so all texts must be scanned.
    """

    def runs(items) -> list[list[str]]:
        """Per way through the pattern, its literal stretches; ``""`` parts them."""
        ways: list[list[str]] = [[""]]
        for name, what in items:
            name = str(name)
            if name == "LITERAL":
                parts = [[chr(what).lower()]]
            elif name == "SUBPATTERN":
                parts = runs(what[3])
            elif name == "BRANCH":
                parts = [way for branch in what[1] for way in runs(branch)]
            elif name == "MAX_REPEAT" and what[:2] == (0, 1):
                parts = [[""], *runs(what[2])]
            else:
                parts = [["", ""]]
            ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(ways, parts)]
        return ways

    return sorted(
        {frozenset(s[i : i + 3] for s in way for i in range(len(s) - 2)) for way in runs(_parser.parse(pattern))},
        key=sorted,
    )


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive) in characters of a rule's matches, in order."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(
        gaps.alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.coalesce(F.length(x["value"]) >= rule.least, F.lit(False))
        return F.struct(
            end.alias("at"), F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return F.when(text.rlike(rule.pattern), F.aggregate(parts, nothing, step)["spans"]).otherwise(
        F.array().cast(SPANS)
    )


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...], row_id: str, text: str) -> DataFrame:
    """Per text key, the kinds whose trigram query the text meets: ``key, kinds``."""
    queries = [
        (rule.kind, branch, sorted(grams))
        for rule in rules
        for branch, grams in enumerate(mandatory_trigrams(rule.pattern))
        if all(mandatory_trigrams(rule.pattern))
    ]
    wanted = sorted({g for _, _, grams in queries for g in grams})
    lowered = docs.select(row_key(F.col(row_id), F.col(text)).alias("key"), F.lower(F.col(text)).alias("text"))
    postings = lowered.select(
        F.explode(F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), g) for g in wanted]))).alias("gram"), "key"
    ).distinct()
    terms = docs.sparkSession.createDataFrame(
        [(kind, branch, len(grams), g) for kind, branch, grams in queries for g in grams],
        "kind string, branch int, needed int, gram string",
    )
    return (
        postings.join(F.broadcast(terms), "gram")  # one row per trigram of the fixed rules
        .groupBy("key", "kind", "branch")
        .agg(F.count(F.lit(1)).alias("met"), F.max("needed").alias("needed"))
        .where("met = needed")
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def labelled(spans: Column, place: int, kind: str) -> Column:
    """Spans with the place and kind of their rule."""
    return F.transform(
        spans, lambda s: F.struct(s["start"], s["end"], F.lit(place).alias("place"), F.lit(kind).alias("kind"))
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a last column ``secrets``: ``array<struct<start, end, place, kind>>`` in order of start, then rule.

    Positions count characters from 0, the end exclusive; ``place`` is the
    rule's position in ``rules``. Null and empty texts have no secrets (an
    empty array). Rows that repeat are scanned each and agree. An empty table
    gives an empty result. A column already named ``secrets`` is replaced;
    others keep their names and values.
    """
    hits = candidate_rules(docs, rules, row_id, text).select(F.col("key").alias("_hit_key"), F.col("kinds").alias("_hit_kinds"))
    whole = F.coalesce(F.col(text), F.lit(""))
    found = []
    for place, rule in enumerate(rules):
        spans = labelled(match_spans(whole, rule), place, rule.kind)
        if all(mandatory_trigrams(rule.pattern)):
            met = F.coalesce(F.array_contains("_hit_kinds", rule.kind), F.lit(False))
            spans = F.when(met, spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:bigint,end:bigint,place:int,kind:string>>")))
    ordered = F.array_sort(
        F.transform(F.concat(*found), lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"]))
    )
    secrets = F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["place"], s["kind"]))
    joined = docs.join(hits, row_key(F.col(row_id), F.col(text)) == F.col("_hit_key"), "left")
    return joined.withColumn("secrets", secrets).drop("_hit_key", "_hit_kinds")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that secrets cover replaced by one ``mark``; the array is ordered by start."""
    form = "struct<end:bigint,opening:array<struct<start:bigint,before:bigint>>>"

    def step(state: Column, s: Column) -> Column:
        # A span opens a stretch if none before it reaches its start.
        opened = F.concat(state["opening"], F.array(F.struct(s["start"].alias("start"), state["end"].alias("before"))))
        opening = F.when(s["start"] > state["end"], opened).otherwise(state["opening"])
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), opening.alias("opening"))

    covered = F.aggregate(secrets, F.struct(F.lit(-1).alias("end"), F.array().alias("opening")).cast(form), step)
    # Blocks of the text, so that cutting a piece doesn't read the text from its start.
    starts = F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda k: F.substring(text, k * BLOCK + 1, F.lit(BLOCK)))
    parts = F.struct(covered.alias("covered"), blocks.alias("blocks"))
    return F.when(F.size(secrets) > 0, once(parts, lambda p: joined(p["covered"], p["blocks"], F.length(text), mark))).otherwise(text)


def joined(covered: Column, blocks: Column, length: Column, mark: str) -> Column:
    """What lies before, between and after the covered stretches of a text, joined by ``mark``."""

    def piece(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))

    between = F.transform(covered["opening"], lambda s: piece(F.greatest(s["before"], F.lit(0)), s["start"]))
    return F.array_join(F.concat(between, F.array(piece(covered["end"], length))), mark)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    basic = F.filter("secrets", lambda s: s["place"] < 3)
    return found.select(
        "doc_id",
        counted("assign"),
        counted("access"),
        counted("hex"),
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
