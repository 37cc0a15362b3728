"""Secret scans: find credentials in texts, and blank them out.

Each rule is a regular expression. From its parse tree follow literals that
every match must contain, and so a Boolean query over trigrams. An inverted
index from trigram to text answers the queries by intersecting postings; a
rule's expression then runs over its candidates only. Rules without a
mandatory trigram run over every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.store import small, stored
from transitwx.llm.words import let
from transitwx.session import table_path


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
]
#: The rules that most reports count; the others only add to them.
BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"
#: More alternatives than this are not multiplied out when literals are derived.
_MOST_ALTERNATIVES = 16


def mandatory_literals(pattern: str) -> list[set[str]]:
    """Sets of lower-cased literals; every match contains one of each set."""
    clauses: list[set[str]] = []

    def keep(texts: set[str]) -> None:
        if all(len(t) >= 3 for t in texts):
            clauses.append(texts)

    def alternatives(op: str, arg) -> set[str] | None:
        """All texts that an element can match, or None if they are too many."""
        if op == "LITERAL":
            return {chr(arg).lower()}
        if op == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            return {chr(a).lower() for _, a in arg}
        if op == "SUBPATTERN":
            return exact(arg[3])
        if op == "BRANCH":
            parts = [exact(p) for p in arg[1]]
            return None if None in parts else set().union(*parts)
        if op == "MAX_REPEAT" and arg[0] == 0 and arg[1] == 1:
            inner = exact(arg[2])
            return None if inner is None else inner | {""}
        return None

    def exact(parsed) -> set[str] | None:
        texts = {""}
        for op, arg in parsed:
            more = alternatives(str(op), arg)
            if more is None or len(texts) * len(more) > _MOST_ALTERNATIVES:
                return None
            texts = {a + b for a in texts for b in more}
        return texts

    run = {""}
    for op, arg in re._parser.parse(pattern):
        more = alternatives(str(op), arg)
        if more is None or len(run) * len(more) > _MOST_ALTERNATIVES:
            keep(run)
            run = {""} if more is None else more
        else:
            run = {a + b for a in run for b in more}
    keep(run)
    return clauses


def trigram_queries(rules: list[Rule]) -> list[tuple[int, int, int, str, int, int]]:
    """Rows (rule, clause, alternative, trigram, trigrams of the alternative, clauses of the rule)."""
    rows = []
    for r, rule in enumerate(rules):
        clauses = mandatory_literals(rule.pattern)
        for c, texts in enumerate(clauses):
            for a, text in enumerate(sorted(texts)):
                grams = sorted({text[i : i + 3] for i in range(len(text) - 2)})
                rows += [(r, c, a, g, len(grams), len(clauses)) for g in grams]
    return rows


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Texts, by hash, that satisfy a rule's trigram query: text_key and the rules as bits."""
    rows = trigram_queries(rules)
    query = docs.sparkSession.createDataFrame(rows, "rule int, clause int, alternative int, gram string, grams int, clauses int")
    grams = F.array(*[F.lit(g) for g in sorted({row[3] for row in rows})])
    postings = docs.select(
        F.xxhash64("text").alias("text_key"),
        F.explode(let(F.lower("text"), lambda t: F.filter(grams, lambda g: F.contains(t, g)))).alias("gram"),
    ).distinct()
    found = postings.join(F.broadcast(query), "gram")
    whole = found.groupBy("text_key", "rule", "clauses", "clause", "alternative", "grams").count().where("count = grams")
    rule_hits = whole.groupBy("text_key", "rule", "clauses").agg(F.count_distinct("clause").alias("n")).where("n = clauses")
    return rule_hits.groupBy("text_key").agg(F.sum(F.expr("shiftleft(1L, rule)")).alias("rule_bits"))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches of a rule that do not overlap, as structs (start, order, end, kind) in code points."""

    def placed(values: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        between = F.split(text, rule.pattern, -1)
        steps = F.arrays_zip(between.alias("gap"), found.alias("hit"), values.alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

        def step(acc: Column, x: Column) -> Column:
            begin = acc["at"] + F.length(x["gap"])
            end = begin + F.length(F.coalesce(x["hit"], F.lit("")))
            span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            long_enough = F.length(x["value"]) >= rule.least
            return F.struct(end.alias("at"), F.when(long_enough, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

        return F.aggregate(steps, start, step)["spans"]

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
        lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(none),
    )


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Adds ``secret_spans``: every match of every rule, ordered by start, then by rule.

    Spans of different rules may overlap. A null text counts as empty. An input
    column named ``secret_spans`` is replaced; all other columns are kept, and
    repeated rows are each scanned.
    """
    hits = stored(candidates(docs.select("text").where("text IS NOT NULL"), rules), "secret-candidates")
    hits = small(hits.withColumnRenamed("text_key", "_secret_key").withColumnRenamed("rule_bits", "_secret_rules"))
    joined = docs.join(hits, F.xxhash64(docs["text"]) == hits["_secret_key"], "left")
    text = F.coalesce(docs["text"], F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = []
    for i, rule in enumerate(rules):
        found = matches(text, rule, i)
        if mandatory_literals(rule.pattern):
            wanted = F.coalesce(F.col("_secret_rules"), F.lit(0)).bitwiseAND(1 << i) != 0
            found = F.when(wanted, found).otherwise(none)
        spans.append(found)
    return joined.withColumn("secret_spans", F.array_sort(F.concat(*spans))).drop("_secret_key", "_secret_rules")


def blank_out(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping or touching spans replaced by one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        fresh = (s["start"] > acc["at"]) | (acc["out"] == "")
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], gap, F.lit(MASK))).otherwise(acc["out"]).alias("out"),
        )

    done = F.aggregate(spans, start, step)
    return F.when(F.size(spans) == 0, text).otherwise(let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text)))))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret blanked out of the text and n_chars counted anew; no document goes."""
    found = find_secrets(docs)
    hit = F.size("secret_spans") > 0
    found = found.withColumn("text", blank_out(F.col("text"), F.col("secret_spans")))
    return found.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("secret_spans")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every stored document."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    base = F.filter("secret_spans", lambda s: s["order"] < len(BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secret_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))
