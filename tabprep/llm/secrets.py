"""Secrets in texts: rules are regular expressions, looked up through a trigram index.

From each rule follows which trigrams a matching text must hold.  An inverted
index of these trigrams, lower-cased, names the documents that can match; only
they are scanned for the rule.  A rule without mandatory trigrams scans every
document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.spans import mask, match_spans, no_spans


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: where ``group`` of the pattern has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

# Most strings that one part of a pattern is spelled out to when looking for mandatory ones.
MOST_SPELLINGS = 64


def _spellings(nodes) -> set[str] | None:
    """All strings that a parsed sequence matches, or None if they are many."""
    found = {""}
    for op, arg in nodes:
        name = str(op)
        if name == "LITERAL":
            part = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            part = {chr(code) for _, code in arg}
        elif name == "SUBPATTERN":
            part = _spellings(arg[-1])
        elif name == "BRANCH":
            branches = [_spellings(branch) for branch in arg[1]]
            part = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            once = _spellings(arg[2])
            part = once if once is None or arg[0] else once | {""}
        else:
            part = None
        if part is None or len(part) * len(found) > MOST_SPELLINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match holds at least one string of each set.

    Only strings of three characters and more count, so the list may be empty.
    """
    clauses, run = [], {""}

    def end_run():
        if all(len(s) >= 3 for s in run):
            lower = {s.lower() for s in run}
            # A string that holds another one of the set adds nothing.
            clauses.append({s for s in lower if not any(other != s and other in s for other in lower)})

    for node in regex_parser.parse(pattern):
        part = _spellings([node])
        if part is not None and len(part) * len(run) <= MOST_SPELLINGS:
            run = {a + b for a, b in product(run, part)}
        else:
            end_run()
            run = part or {""}
    end_run()
    return clauses


def trigrams(string: str) -> set[str]:
    return {string[i : i + 3] for i in range(len(string) - 2)}


def trigram_index(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """Postings ``(trigram, id)`` of the wanted trigrams in the lower-cased column ``text``."""
    lower = docs.select("id", F.lower("text").alias("lower"))
    present = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in sorted(wanted)])
    return lower.select("id", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(id, kinds)``: the rules whose mandatory trigrams the postings of a document hold."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))

    def holds(rule: SecretRule) -> Column:
        return reduce(Column.__and__, [
            reduce(Column.__or__, [
                reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(trigrams(string))])
                for string in sorted(clause)])
            for clause in mandatory_strings(rule.pattern)])

    kinds = F.array_compact(F.array(*[F.when(holds(r), F.lit(r.kind)) for r in rules]))
    return held.select("id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _scanned(docs: DataFrame, rules: tuple[SecretRule, ...], id_col: str, text_col: str) -> DataFrame:
    """``row`` with all columns of a document, ``text`` and its sorted ``spans``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    indexed = tuple(r for r in rules if mandatory_strings(r.pattern))
    if indexed:
        wanted = set().union(*[trigrams(s) for r in indexed for clause in mandatory_strings(r.pattern) for s in clause])
        hits = candidates(trigram_index(rows, wanted), indexed).withColumnRenamed("id", "hit")
        rows = rows.join(hits.hint("merge"), F.col("id").eqNullSafe(F.col("hit")), "left")
    found = []
    for rank, rule in enumerate(rules):
        spans = match_spans(F.col("text"), rule.pattern, rule.kind, rank,
                            lambda part, least=rule.least: F.char_length(part) >= least, rule.group)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans).otherwise(no_spans()) if rule in indexed else spans)
    return rows.select("row", "text", F.array_sort(F.concat(*found)).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id column and ``spans``, an array of kind, start and end, for every row.

    A null or empty text has none.  Rows that share an id are scanned each; an
    empty table gives an empty one.
    """
    return _scanned(docs, rules, id_col, text_col).select(F.col(f"row.`{id_col}`").alias(id_col), "spans")


def mask_secrets(docs: DataFrame, instead: str = "[secret]", rules: tuple[SecretRule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``instead``; null texts stay null."""
    masked = _scanned(docs, rules, id_col, text_col).select(
        "row", F.when(F.col(f"row.`{text_col}`").isNotNull(), mask(F.col("text"), F.col("spans"), instead)).alias("masked"))
    return masked.select(*[F.col("masked").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
