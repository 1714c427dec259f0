"""Personal data in texts: patterns propose spans, checks confirm them, words nearby adjust the score.

Everything is a Spark expression over the text, so a table is scanned once and
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text
from tabprep.llm.spans import cut, match_spans, no_spans, with_code_points

# Characters before a span in which context words count, and what one of them adds to the score.
CONTEXT_CHARS = 60
CONTEXT_SCORE = 0.3


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """14 to 19 digits whose check digit is right."""
    digits = _digits(match)
    return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def passes_mod_97(match: Column) -> Column:
    """An account number whose remainder is 1, with its letters as numbers from 10 and its first four signs last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    remainder = F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda done, sign: F.when(sign == "", done).when(sign.between("0", "9"), (done * 10 + F.ascii(sign) - 48) % 97)
        .otherwise((done * 100 + F.ascii(sign) - 55) % 97))
    return F.char_length(plain).between(15, 34) & (remainder == 1)


@dataclass(frozen=True)
class PersonalDataRule:
    """A kind of personal data: its pattern, a text that every match holds, the check, and its score."""

    kind: str
    pattern: str
    holds: str
    check: Callable[[Column], Column] | None
    score: float
    context: str


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# The parts that repeat are possessive or start where no match could have started before, so that a long
# text of one kind of sign takes linear time.
RULES = (
    PersonalDataRule(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", None, 0.7,
        r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    PersonalDataRule(
        "ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
        lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.5, r"(?i)\b(?:ip|address|host|server|login)\b"),
    PersonalDataRule(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "", passes_luhn, 0.6, r"(?i)\b(?:card|visa|mastercard|credit|payment)\b"),
    PersonalDataRule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.char_length(_digits(m)).between(10, 15), 0.6,
        r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    PersonalDataRule(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+", "", passes_mod_97, 0.7, r"(?i)\b(?:iban|account|bank|konto)\b"),
)


def _weigh_context(text: Column, spans: Column, rules: tuple[PersonalDataRule, ...]) -> Column:
    """The spans with a higher score where a word that goes with their kind stands shortly before them."""
    def weigh(points: Column, span: Column) -> Column:
        before = cut(points, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        near = reduce(Column.__or__, [(span["kind"] == rule.kind) & before.rlike(rule.context) for rule in rules])
        return span.withField("score", span["score"] + F.when(near, CONTEXT_SCORE).otherwise(0.0))

    weighed = with_code_points(text, lambda points: F.transform(spans, lambda span: weigh(points, span)))
    return F.when(F.size(spans) > 0, weighed).otherwise(spans)


def find_personal_data(docs: DataFrame, rules: tuple[PersonalDataRule, ...] = RULES, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The id column and ``spans``, an array of kind, start, end and score, for every row.

    The score is that of the kind, and more if a word that goes with it stands in
    the ``CONTEXT_CHARS`` characters before the span.  A null or empty text has no
    spans; repeated rows are scanned each; an empty table gives an empty one.
    """
    text = F.col("text")
    found = []
    for rank, rule in enumerate(rules):
        spans = match_spans(text, rule.pattern, rule.kind, rank, rule.check, 0, rule.score)
        found.append(F.when(F.contains(text, F.lit(rule.holds)), spans).otherwise(no_spans()) if rule.holds else spans)
    rows = id_and_text(docs, id_col, text_col).withColumn("spans", F.array_sort(F.concat(*found)))
    return rows.select(F.col("id").alias(id_col), _weigh_context(text, F.col("spans"), rules).alias("spans"))
