"""Find secrets in texts with a trigram index in front of the patterns.

Every rule is a regular expression.  From each, a Boolean query over trigrams
is derived: whatever the pattern matches must contain them.  An inverted index
(trigram -> documents) over the trigrams that any rule asks for is intersected
by those queries, and only the documents that remain are searched with the
pattern.  A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents, text_or_empty


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``pattern`` must mean the same to Java and Python.  A match counts when its
    group ``group`` has ``least`` characters or more.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its BEGIN line through its END line.  If another marker or the
#: end of the text comes first, it goes on through the base64 that follows: runs of 24
#: or more characters, and shorter ones that fill the next line.  Line ends may be
#: written as \n.  Possessive repeats keep Java from recursing on long keys.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:[\r\n]|\\[rn])++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"""(?:(?:[\t\r\n\x20"'>]|\\[rn])*+[A-Za-z0-9+/=]{24,}+"""
    r"""|[\t\x20"']*+(?:\r?\n|(?:\\r)?\\n)[\t\x20"'>]*+[A-Za-z0-9+/=]++(?![\t\x20]*+[^\t\x20\r\n\\"']))*+)"""
)

BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # A run of 24 or more; shorter runs are never built.
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", PRIVATE_KEY),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: Sets of strings that grow beyond this are treated as unknown.
MOST_STRINGS = 64

#: A conjunction of clauses; each clause is a set of alternatives, each
#: alternative a set of trigrams that occur together.  Empty: no condition.
TrigramQuery = list[frozenset[frozenset[str]]]


def _strings(node: tuple) -> set[str] | None:
    """All strings that a pattern node can match, lower-cased; None if too many."""
    op, arg = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN":
        if all(str(o) == "LITERAL" for o, _ in arg):
            return {chr(a).lower() for _, a in arg}
        return None
    if op == "SUBPATTERN":
        return _joined(arg[-1])
    if op == "BRANCH":
        branches = [_joined(b) for b in arg[1]]
        return None if None in branches else set().union(*branches)
    if op == "MAX_REPEAT" and arg[1] == 1:
        inner = _joined(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        one = _strings(node)
        if one is None or len(found) * len(one) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, one)}
    return found


def trigram_query(pattern: str) -> TrigramQuery:
    """The trigrams that every match of the pattern must contain."""
    clauses: TrigramQuery = []
    run = {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            # Whatever has a superset of an alternative's trigrams has that alternative.
            clauses.append(frozenset(s for s in sets if not any(other < s for other in sets)))

    for node in regex_parser.parse(pattern):
        one = _strings(node)
        if one is None or len(run) * len(one) > MOST_STRINGS:
            close()
            run = {""} if one is None else one
        else:
            run = {a + b for a, b in product(run, one)}
    close()
    return clauses


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one (trigram, doc_id) row per trigram that a text has."""
    # Inside transform() the lower-case text is made once, not once per trigram.
    present = F.transform(
        F.array(F.lower(text_or_empty())),
        lambda text: F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams])),
    )
    return docs.select("doc_id", F.explode(F.flatten(present)).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect the postings: per document, a flag for each rule with a query."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for alternative in clause for t in alternative})

    def has(trigram: str) -> Column:
        return F.bool_or(F.col("trigram") == trigram)

    def met(query: TrigramQuery) -> Column:
        clauses = [
            reduce(or_, [reduce(and_, map(has, sorted(a))) for a in sorted(clause, key=sorted)]) for clause in query
        ]
        return reduce(and_, clauses)

    flags = [met(q).alias(kind) for kind, q in queries.items()]
    return postings(docs, trigrams).groupBy("doc_id").agg(*flags)


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule in one text, left to right: array of (start, rule, kind, end)."""
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        spans = F.when(F.length(x["value"]) >= rule.least, F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of the documents, and ``secrets``: array of (start, rule, kind, end).

    Offsets count code points, ends are exclusive; matches of one rule never
    overlap, matches of different rules may.  The array is sorted by start, then
    by the order of the rules.  A null text has no secrets.  Documents without an
    id are searched with every rule, and repeated ids share their candidates.  An
    input column named ``secrets`` is replaced.
    """
    flags = candidates(docs, rules)
    flags = flags.select(F.col("doc_id").alias("_id"), F.struct(*[c for c in flags.columns if c != "doc_id"]).alias("_may"))
    rows = docs.select(F.struct("*").alias("_doc"), docs["doc_id"].alias("_key"))
    joined = rows.join(flags, F.col("_key") == F.col("_id"), "left")
    text = text_or_empty(F.col("_doc.text"))
    indexed = set(flags.schema["_may"].dataType.names)
    spans = []
    for order, rule in enumerate(rules):
        found = _matches(text, rule, order)
        if rule.kind in indexed:
            found = F.when(F.col(f"_may.{rule.kind}") | F.col("_key").isNull(), found)
        spans.append(found)
    nothing = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    secrets = F.sort_array(F.concat(*[F.coalesce(s, nothing) for s in spans]))
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c != "secrets"]
    return joined.select(*kept, secrets.alias("secrets"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each secret replaced by ``<kind>``; every document stays.

    Overlapping secrets become one mask.  ``n_chars``, if there, is recounted.
    """
    text = F.col("text")

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        mask = F.when(x["start"] >= done["at"], F.concat(F.lit("<"), x["kind"], F.lit(">"))).otherwise("")
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], gap, mask).alias("text")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(
        F.col("secrets"), start, step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    found = find_secrets(docs, rules)
    out = found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        out = out.withColumn("n_chars", F.coalesce(changed, F.col("n_chars")))
    return out.select(*docs.columns) if "secrets" not in docs.columns else out


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets of every document.

    Columns: doc_id; n_assign, n_access, n_hex; base_sha256, the digest of those
    three kinds' spans; spans, all spans as ``kind:start:end``.
    """
    found = find_secrets(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(r.kind) for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
