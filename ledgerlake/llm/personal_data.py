"""Personal data in texts, found with built-in SQL functions only.

A regular expression per kind proposes spans, a validator (number ranges,
digit counts, the Luhn check, IBAN's mod 97) confirms or drops them, and words
near a span raise its score. Patterns match greedily and possessively, so the
time stays linear in the text, however long its words or numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:bigint,end:bigint,match:string,score:double>"
#: How many characters before and after a span count as near.
CONTEXT = 40
CONTEXT_BONUS = 0.4
#: Elements of an array that are appended one by one.
PIECE = 256
MIN_SCORE = 0.5


def _always(match: Column) -> Column:
    return F.lit(True)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return match.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    """Moved four characters round and with letters as 10 to 35, the number leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(turned, F.lit(0), lambda left, c: F.when(c == "", left).otherwise(
        (left * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """A known country's numbers end at their length, so that a capital word or number after them does no harm.

    Those of other countries end at the latest before what looks like the start of a further one.
    """
    known = "|".join(f"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())
    listed = "|".join(" ".join(IBAN_COUNTRIES.values()).split())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:(?: (?![A-Z]{{2}}[0-9]{{2}}))?[A-Z0-9]){{11,30}})\b"


@dataclass(frozen=True)
class Kind:
    """score: without context; near: words that add CONTEXT_BONUS when they stand near the span."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str


_LOCAL = "[A-Za-z0-9._%+-]"
#: Kinds with a fixed definition: every confirmed match counts, whatever stands near it.
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.6, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.5, "ip|address|host|server"),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", _is_card, 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.5, "phone|tel|call|fax|mobile"),
)
#: Further kinds, reported from MIN_SCORE on.
MORE_KINDS = (
    Kind("iban", _iban_pattern(), _is_iban, 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _always, 0.3, "ssn|social|security"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,128}(?![A-Za-z0-9])", _always, 0.3, "token|secret|key|password"),
)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The numbers (from 0 on) combined up to each one.

    Appending to an array copies it, so the array is built in pieces.
    """
    none = F.array().cast("array<bigint>")

    def step(state: Column, x: Column) -> Column:
        return _once(combine(state["at"], x), lambda at: F.struct(at.alias("at"), F.concat(state["all"], F.array(at)).alias("all")))

    def piece(state: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("all")), step)
        return _once(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["all"], F.array(d["all"])).alias("all")))

    def pieces(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / PIECE).cast("int")), lambda k: F.slice(x, k * PIECE + 1, F.lit(PIECE)))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<array<bigint>>").alias("all"))
    return F.flatten(F.aggregate(_once(numbers, pieces), start, piece, lambda s: s["all"]))


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind: positions in characters, the end exclusive.

    ``split`` gives what lies between the matches, so that the lengths of gaps
    and matches add up to the positions.
    """
    def located(matches: Column, gaps: Column) -> Column:
        n = F.size(matches)
        lengths = F.zip_with(F.slice(gaps, F.lit(1), n), matches, lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("bigint"))
        found = F.arrays_zip(F.slice(gaps, F.lit(1), n).alias("before"), matches.alias("match"), F.slice(gaps, F.lit(2), n).alias("after"),
                             _running(lengths, lambda at, length: at + length).alias("end"))
        return F.transform(F.filter(found, lambda x: kind.confirm(x["match"])), span)

    def span(x: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(x["before"], F.lit(CONTEXT)), F.left(x["after"], F.lit(CONTEXT)))).rlike(rf"\b(?:{kind.near})")
        return F.struct(F.lit(kind.name).alias("kind"), (x["end"] - F.char_length(x["match"])).alias("start"), x["end"].alias("end"), x["match"].alias("match"),
                        (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"))

    return _once(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda matches: F.when(
        F.exists(matches, kind.confirm), _once(F.split(text, kind.pattern, -1), lambda gaps: located(matches, gaps))).otherwise(
            F.array().cast(f"array<{SPAN}>")))


def personal_data(text: Column) -> Column:
    """All findings in ``text``: an array of (kind, start, end, match, score), by kind and then start.

    Null text counts as empty; a text without findings gives an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    base = [_spans(text, k) for k in BASE_KINDS]
    more = [F.filter(_spans(text, k), lambda s: s["score"] >= MIN_SCORE) for k in MORE_KINDS]
    return F.concat(*base, *more)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each finding in the text replaced by its kind, as in ``<EMAIL>``.

    Of overlapping findings, the one that starts first gives the name, and all
    that they cover goes. A null text stays null; all columns stay.
    """
    text = F.col(text_col)

    def masked(spans: Column) -> Column:
        return _once(_running(F.transform(spans, lambda x: x["end"]), F.greatest), lambda covered: F.concat(
            F.array_join(F.transform(spans, lambda x, i: hidden(x, F.coalesce(F.get(covered, i - 1), F.lit(0)))), ""),
            F.substr(text, (F.element_at(covered, -1) + 1).cast("int"))))

    def hidden(x: Column, at: Column) -> Column:
        before = F.substr(text, (at + 1).cast("int"), (x["start"] - at).cast("int"))
        return F.when(x["start"] >= at, F.concat(before, F.lit("<"), F.upper(x["kind"]), F.lit(">"))).otherwise("")

    spans = F.array_sort(F.transform("__found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = docs.withColumn("__found", personal_data(text))
    return found.withColumn(text_col, F.when(F.size("__found") > 0, _once(spans, masked)).otherwise(text)).drop("__found")
