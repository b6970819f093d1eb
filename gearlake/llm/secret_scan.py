"""Secret scans over a trigram inverted index.

A regular expression can only match a text that has the trigrams of its literal parts. For each rule this
gives a Boolean query: one of several sets of trigrams must be there as a whole. The index has a posting
(trigram, doc_id) for every document and every trigram that some query names. Intersecting the postings
leaves the candidates of each rule, and only those are searched with the rule's expression. A rule without
any mandatory trigram, like a run of hex digits, is searched in every text.

All work stays in Spark expressions. ``docs`` must give its rows in the same order if a task is repeated, as
a table does.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearlake.llm.quality import once
from gearlake.llm.store import free_prefix, saved

try:
    from re import _constants as sre, _parser as sre_parser
except ImportError:
    import sre_constants as sre
    import sre_parse as sre_parser

GAP = "\0"  # in a literal form: something that is not literal


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the group ``measured`` must be at least."""

    kind: str
    pattern: str
    measured: int = 0
    length: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def literal_forms(parsed) -> set[str]:
    """Lower-case texts, with gaps, one of which every match of a parsed expression contains in this order."""
    forms = {""}
    for op, value in parsed:
        if op is sre.LITERAL:
            found = {chr(value).lower()}
        elif op is sre.IN and len(value) <= 8 and all(o is sre.LITERAL for o, _ in value):
            found = {chr(v).lower() for _, v in value}
        elif op is sre.SUBPATTERN:
            found = literal_forms(value[-1])
        elif op is sre.BRANCH:
            found = set().union(*map(literal_forms, value[1]))
        elif op is sre.MAX_REPEAT and value[:2] == (0, 1):
            found = literal_forms(value[2]) | {""}
        elif op is sre.MAX_REPEAT and value[0]:
            found = {f + GAP + f if value[1] > 1 else f for f in literal_forms(value[2])}
        else:
            found = {GAP}
        forms = {a + b for a, b in itertools.product(forms, found)}
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams, one of which each match contains as a whole; None if a match may have none of them."""
    sets = {frozenset(part[i:i + 3] for part in form.split(GAP) for i in range(len(part) - 2))
            for form in literal_forms(sre_parser.parse(pattern))}
    least = [s for s in sets if not any(other < s for other in sets)]
    return None if frozenset() in sets else sorted(least, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigram query each document meets."""
    wanted = [(rule.kind, n, len(s), t) for rule in rules for n, s in enumerate(trigram_query(rule.pattern) or ())
              for t in sorted(s)]
    lowered = once(docs.select("doc_id", "text"), lowered=F.lower("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t))
                                        for t in sorted({w[-1] for w in wanted})]))
    postings = lowered.select("doc_id", F.explode(present).alias("trigram")).distinct()
    terms = F.broadcast(docs.sparkSession.createDataFrame(wanted, "kind string, part int, size int, trigram string"))
    return postings.join(terms, "trigram").groupBy("doc_id", "kind", "part").agg(
        F.count(F.lit(1)).alias("n"), F.first("size").alias("size")).where("n = size") \
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _places(rule: Rule, number: int) -> Column:
    """Matches of a rule in order: characters since the match before, own characters, measured characters."""
    pattern = F.lit(rule.pattern)
    measured = (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.measured))) if rule.measured else F.length
    return F.filter(F.zip_with(
        F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", rule.pattern),
        lambda m, before: F.struct(F.lit(number).alias("rule"), F.length(before).alias("gap"), F.length(m).alias("size"),
                                   measured(m).alias("measured"))), lambda p: p["size"].isNotNull())


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs``; spans are (start, rule, end), sorted, in characters, end exclusive.

    ``rule`` is the position in ``rules``. Matches of one rule are the leftmost ones that don't overlap, less those
    whose measured group is too short; spans of different rules may overlap. NULL texts count as empty. Repeated
    rows are searched one by one; other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = saved(candidates(texts, rules), "secret-candidates")
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    known = rows.join(found.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    none = F.array().cast("array<struct<rule:int,gap:int,size:int,measured:int>>")
    places = [_places(r, n) if trigram_query(r.pattern) is None
              else F.when(F.array_contains("kinds", r.kind), _places(r, n)).otherwise(none) for n, r in enumerate(rules)]
    parts = known.select("row", "doc_id", F.posexplode_outer(F.concat(*places)).alias("place", "p")) \
        .select("row", "doc_id", "place", "p.*").repartition("row")
    return parts.select("row", "doc_id", "rule", "size", "measured", F.expr(
        "sum(gap + size) over (partition by row, rule order by place) - size").cast("int").alias("start")) \
        .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(
            F.col("measured") >= F.element_at(F.array(*[F.lit(r.length) for r in rules]), F.col("rule") + 1),
            F.struct("start", "rule", (F.col("start") + F.col("size")).alias("end"))))).alias("spans")) \
        .select("doc_id", "spans")


def merged(spans: Column) -> Column:
    """Spans sorted by start, with those that touch or overlap joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(wider))) \
            .otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """All rows of ``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars`` is brought up to date.

    A row is only changed through its ``doc_id``: rows without one go through the same search one by one and
    lose their text if it has a secret. Rows that share a ``doc_id`` but not the text are cut at the places of
    all of them.
    """
    cuts, of = (free_prefix(docs) + name for name in ("cuts", "of"))
    spans = saved(find_secrets(docs, rules).where(F.size("spans") > 0).groupBy("doc_id").agg(
        merged(F.array_sort(F.flatten(F.collect_list("spans")))).alias(cuts)), "secret-spans")
    known = docs.join(spans.withColumnRenamed("doc_id", of), F.col("doc_id").eqNullSafe(F.col(of)), "left")
    ends = F.concat(F.array(F.lit(0)), F.col(f"{cuts}.end"))
    starts = F.concat(F.col(f"{cuts}.start"), F.array(F.length("text")))
    kept = F.zip_with(ends, starts, lambda e, s: F.substring(F.col("text"), e + 1, F.greatest(s - e, F.lit(0))))
    text = F.when(F.col(cuts).isNull(), F.col("text")).when(F.col("doc_id").isNull(), F.lit(mark)) \
        .otherwise(F.array_join(kept, mark))
    cleaned = known.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
