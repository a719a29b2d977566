"""Secret scans over a trigram index.

A rule's expression can only match a text that holds certain runs of three
characters. These are derived from the expression, looked up in an inverted
index of the texts, and only texts in which they all occur are searched with
the expression itself. A rule without such runs searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as parser  # the syntax tree of an expression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import free_name, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and how many characters one of its groups needs."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A run of the characters after AKIA, or of hexadecimal digits, is matched whole or not at all, so
# their least lengths are part of the expression.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("privatekey", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def literal_runs(pattern: str, most: int = 64) -> list[set[str]]:
    """Strings of which every match holds one, for each stretch of the expression that has a fixed text.

    Alternatives and optional characters multiply the strings of a stretch; a
    stretch with more than ``most`` is left out. Everything is lower-cased.
    """
    runs: list[set[str]] = []

    def walk(items, heads: set[str]) -> set[str]:
        """Strings that may end where the items end, the parts before it that were cut off being in ``runs``."""
        for op, value in items:
            name, parts = str(op), None
            if name == "LITERAL":
                parts = {chr(value).lower()}
            elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
                parts = {chr(code).lower() for _, code in value}
            elif name == "SUBPATTERN":
                parts = exact(value[-1])
            elif name == "BRANCH":
                options = [exact(option) for option in value[1]]
                parts = None if None in options else set().union(*options)
            elif name == "MAX_REPEAT" and value[1] <= 2:
                once = exact(value[2])
                parts = None if once is None else {"".join(t) for n in range(value[0], value[1] + 1)
                                                   for t in product(once, repeat=n)}
            if parts is None or len(heads) * len(parts) > most:
                runs.append(heads)
                heads = {""}
            else:
                heads = {a + b for a in heads for b in parts}
        return heads

    def exact(items) -> set[str] | None:
        """All strings that the items match, None if they are not a short list."""
        before = len(runs)
        found = walk(items, {""})
        whole = len(runs) == before
        del runs[before:]
        return found if whole else None

    runs.append(walk(parser.parse(pattern), {""}))
    runs = [run for run in runs if min(map(len, run)) >= 3]
    # A string that holds another one adds nothing to the choice.
    return [{s for s in run if not any(other in s for other in run - {s})} for run in runs]


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def _candidates(texts: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """For each text's ``key``, one boolean column for each rule that has mandatory trigrams."""
    queries = {r.kind: [[trigrams(s) for s in sorted(run)] for run in literal_runs(r.pattern)] for r in rules}
    queries = {kind: runs for kind, runs in queries.items() if runs}
    wanted = sorted({t for runs in queries.values() for run in runs for option in run for t in option})
    if not wanted:
        return None
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in wanted]))
    index = texts.select("key", F.lower("text").alias("lower")).select(F.explode(held).alias("trigram"), "key")
    postings = stored(index.distinct(), "postings")
    found = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    matches = {kind: reduce(and_, [reduce(or_, [reduce(and_, [F.array_contains("held", t) for t in sorted(option)])
                                                for option in run]) for run in runs]) for kind, runs in queries.items()}
    return (found.select("key", *[m.alias(f"may_{kind}") for kind, m in matches.items()])
            .filter(" or ".join(f"may_{kind}" for kind in matches)))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches as an array of spans.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(rule.group + 1 if rule.group else 0))
    parts = F.arrays_zip(matches.alias("match"), checked.alias("checked"), F.split(text, rule.pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        enough = F.coalesce(F.length(part["checked"]), F.lit(0)) >= rule.least
        return F.struct(end.alias("at"), F.when(enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
                        .alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done["spans"])


def scan(docs: DataFrame, name: str = "secrets", text: str = "text",
         rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add an array of the secrets in each whole text, by place and then in the order of the rules.

    A span has ``start`` and ``end`` in characters (the end is exclusive), the
    ``kind`` and its ``rank`` among the rules. A NULL or empty text has none. Spans of
    one kind do not overlap; spans of different kinds may. A column named ``name`` is
    replaced, all others stay.
    """
    key, flags = free_name(docs, "_key"), free_name(docs, "_flags")
    keyed = docs.withColumn(key, F.xxhash64(text))
    may = _candidates(keyed.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")),
                      list(rules))
    checks = {r.kind: F.col(text).rlike(r.pattern) for r in rules}
    if may is not None:
        kinds = [c.removeprefix("may_") for c in may.columns[1:]]
        # Stored, so that Spark knows its size and can split a text with very many copies over several tasks.
        may = stored(may.select(F.col("key").alias(key), F.struct(*may.columns[1:]).alias(flags)), "candidates")
        keyed = keyed.join(may, key, "left")
        checks |= {kind: F.coalesce(F.col(f"{flags}.may_{kind}"), F.lit(False)) for kind in kinds}
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(checks[r.kind], _spans(F.col(text), r, i)).otherwise(none) for i, r in enumerate(rules)]
    return keyed.withColumn(name, F.array_sort(F.concat(*found))).drop(key, flags)


def count(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with the kind in square brackets in place of each secret; overlapping ones become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        clear = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                         F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], clear).otherwise(done["out"]).alias("out"))

    whole = F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
