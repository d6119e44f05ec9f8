"""Personal data in texts: patterns propose spans, checks and nearby words decide.

For every kind of data a regular expression proposes spans.  A validator then
confirms or rejects each one: the Luhn sum for payment cards, the mod-97 sum for
bank accounts, the range of the numbers for addresses.  Every kind has a score
that says how far its pattern alone can be trusted; words such as "call" or
"password" within 40 characters raise it.  A span counts from ``MIN_SCORE`` on, so
a bare ten-digit number is personal only next to a word that says so.

The context of a span ends at the neighbouring proposals of its kind.  Patterns
use possessive repetition and start only where a run of their characters starts,
so the time per text grows with its length, also for one word of a megabyte.

Everything is a projection of built-in functions: no shuffle and no Python.

Defined cases: a null text counts as empty and has no spans.  Offsets are code
points from zero, the end is exclusive.  Every row is judged by itself, also a
repeated one; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.35
CONTEXT_CHARS = 40

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"
# Characters after the check digits of an account number, by country.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI",
    16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV", 18: "BG BH CR DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR",
    23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA",
    26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU"}
ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length}}}"
                   for length, codes in ACCOUNT_LENGTHS.items())
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_count(value: Column, low: int, high: int) -> Column:
    return F.length(digits(value)).between(low, high)


def is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is divisible by ten."""
    number = F.reverse(digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(number, at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add)
    return F.when(digit_count(value, 13, 19), total % 10 == 0).otherwise(False)


def is_account(value: Column) -> Column:
    """An international bank account number whose check digits agree (mod 97 gives 1)."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                         F.substring(moved, at, F.lit(1))) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # a text without a match of this short pattern cannot hold the kind
    pattern: str
    score: float
    words: str
    valid: Callable[[Column], Column] | None = None


BASE_KINDS = (
    Kind("email", "@",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, "mail|contact|write"),
    Kind("ip", "[0-9]\\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         0.6, "ip|address|host|server", lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    Kind("card", "[0-9][0-9 -][0-9]", r"[0-9](?:[\x20-]?+[0-9])++",
         0.6, "card|visa|credit|payment", is_card),
    Kind("phone", "\\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         0.6, "phone|call|tel|mobile|fax", lambda v: digit_count(v, 9, 15)),
)
MORE_KINDS = (
    Kind("account", "[A-Z][0-9][0-9]",
         rf"(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9])",
         0.6, "iban|account|bank|transfer", is_account),
    Kind("local_phone", "[0-9][0-9]",
         r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20(-]{1,2})\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}"
         r"[\x20.-][0-9]{3,4}(?![0-9.-])",
         0.3, "phone|call|tel|mobile|fax"),
    Kind("secret", "[0-9]", r"(?<![A-Za-z0-9])[A-Za-z0-9_]{24,}+(?![A-Za-z0-9])",
         0.3, "token|secret|password|passwd|api.?key|credential",
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")),
)
KINDS = BASE_KINDS + MORE_KINDS


def _starts(found: Column, gaps: Column) -> Column:
    """The offset of every proposal, from the lengths of what stands before it.

    The offsets are collected as text: the state of an aggregation is copied at
    every step, and an array of spans would make that slow for very many spans.
    """
    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        return F.struct((start + F.length(part["value"])).alias("at"),
                        F.concat(done["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    parts = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("before"))
    starts = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")),
                         step, lambda done: done["starts"])
    return F.split(F.rtrim(starts), " ")


def _spans(kind: Kind, found: Column, gaps: Column) -> Column:
    """The accepted spans of one kind, from its proposals and the text between them."""
    parts = F.arrays_zip(
        found.alias("value"), _starts(found, gaps).alias("start"),
        F.slice(gaps, 1, F.size(found)).alias("before"),
        F.slice(gaps, 2, F.size(found)).alias("after"))

    def judge(part: Column) -> Column:
        value, start = part["value"], part["start"].cast("bigint")
        near = F.concat_ws(" ", F.right(part["before"], F.lit(CONTEXT_CHARS)),
                           F.left(part["after"], F.lit(CONTEXT_CHARS)))
        named = near.rlike(rf"(?i)(?<!\p{{L}})(?:{kind.words})")
        score = F.lit(kind.score) + F.when(named, CONTEXT_SCORE).otherwise(0.0)
        valid = F.lit(True) if kind.valid is None else kind.valid(value)
        return F.when(valid & (score >= MIN_SCORE), F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"),
            (start + F.length(value)).alias("end"), score.alias("score")).cast(SPAN))

    return F.when(F.size(found) > 0, F.array_compact(F.transform(parts, judge))) \
        .otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id`` and ``spans``: every accepted span, by kind as listed, then by position."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", text.alias("text"), *[
        F.when(text.rlike(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
        .otherwise(none).alias(f"found_{k.name}") for k in kinds])
    cut = found.select("doc_id", *[f"found_{k.name}" for k in kinds], *[
        F.when(F.size(f"found_{k.name}") > 0, F.split("text", k.pattern, -1))
        .otherwise(none).alias(f"gaps_{k.name}") for k in kinds])
    return cut.select("doc_id", F.concat(*[
        _spans(k, F.col(f"found_{k.name}"), F.col(f"gaps_{k.name}")) for k in kinds]).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_report(docs: DataFrame) -> DataFrame:
    """Counts of the four basic kinds per document, a digest of their spans, and all spans."""
    found = personal_spans(docs)
    names = [k.name for k in BASE_KINDS]

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"].isin(names))
    return found.select("doc_id", *[count(n).alias(f"n_{n}") for n in names],
                        F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
