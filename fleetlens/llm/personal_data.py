"""Personal data in texts: patterns propose, checksums confirm, context counts.

Everything here is a column expression, so texts never leave the JVM. A
pattern splits a text into matches and what lies between them; running sums of
their lengths give the places. The patterns use possessive quantifiers and
start only where a longer match could not have started before, which keeps
them linear on any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Length of an account number by the country it begins with.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{n - 4}}}+" for n, c in _IBAN_LENGTHS.items())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _iban(value: Column) -> Column:
    """Remainder 1 modulo 97, with the first four characters moved to the end
    and letters counted from 10."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    code = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.ascii(F.substr(turned, i, F.lit(1))))
    rest = F.aggregate(code, F.lit(0), lambda r, c: F.when(c < 58, r * 10 + c - 48).otherwise(r * 100 + c - 55) % 97)
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """``score`` is that of a confirmed match without context; one of the
    ``context`` words shortly before it adds ``CONTEXT``."""

    name: str
    pattern: str
    confirm: object
    score: float
    context: str
    hint: str  # what a text with a match holds at least


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.8, "e-?mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", lambda v: F.rlike(v, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")), 0.6, "ip|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _card, 0.7, "card|credit|visa|payment", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _iban, 0.8, "iban|account|bank", ""),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~F.rlike(v, F.lit("^(?:000|666|9)|-00-|-0000$")), 0.3, "ssn|social|security|national", "-"),
)
CONTEXT = 0.2
#: Characters before a match that are searched for context words.
NEARBY = 40
#: Score from which a match is reported.
REPORTED = 0.5

#: Matches whose places are added up at once.
BLOCK = 256

_SPAN = "struct<kind: string, start: int, end: int, score: double>"


def _matches(text: Column, kind: Kind) -> Column:
    """(before, value, score) for each match, and one without a value at the
    end. The score is 0 if the match isn't confirmed."""
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda b, v: F.struct(b.alias("before"), v.alias("value"))
    )

    def scored(pieces: Column) -> Column:
        return F.transform(pieces, lambda m, i: F.struct(m["before"].alias("before"), m["value"].alias("value"), _score(pieces, m, i, kind).alias("score")))

    # As an element of an array the pieces are made once, not for each match.
    return F.transform(F.array(pieces), scored)[0]


def _score(pieces: Column, match: Column, at: Column, kind: Kind) -> Column:
    # Matches have two characters or more, so these reach far enough back.
    count = F.least(at, F.lit(NEARBY // 2))
    earlier = F.transform(F.slice(pieces, at - count + 1, count), lambda m: F.right(F.concat(m["before"], m["value"]), F.lit(NEARBY)))
    nearby = F.right(F.concat(F.array_join(earlier, ""), F.right(match["before"], F.lit(NEARBY))), F.lit(NEARBY))
    context = F.when(F.rlike(nearby, F.lit(rf"(?i)\b(?:{kind.context})")), CONTEXT).otherwise(0.0)
    return F.when(match["value"].isNotNull() & kind.confirm(match["value"]), kind.score + context).otherwise(0.0)


def _running(items: Column, first: Column, before: object, size: object) -> Column:
    """``first`` plus the sizes of all earlier items and what lies before its
    own value, for each item. A list grows by copying it, so this is for short
    ones."""

    def add(state: Column, item: Column) -> Column:
        return F.struct((state["at"] + size(item)).alias("at"), F.concat(state["starts"], F.array(state["at"] + before(item))).alias("starts"))

    return F.aggregate(items, F.struct(first.alias("at"), F.array().cast("array<int>").alias("starts")), add, lambda s: s["starts"])


def _starts(matches: Column) -> Column:
    """Where the value of each match begins: running sums within blocks, on
    top of running sums of the blocks."""
    before = lambda m: F.length(m["before"])
    size = lambda m: F.length(m["before"]) + F.coalesce(F.length(m["value"]), F.lit(0))
    blocks = F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK)), lambda i: F.slice(matches, i, BLOCK))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, m: n + size(m)))
    offsets = _running(sums, F.lit(0), lambda n: F.lit(0), lambda n: n)
    return F.flatten(F.zip_with(blocks, offsets, lambda b, at: _running(b, at, before, size)))


def _spans(text: Column, kind: Kind) -> Column:
    none = F.array().cast(f"array<{_SPAN}>")

    def placed(matches: Column) -> Column:
        return F.zip_with(
            matches, _starts(matches), lambda m, at: F.struct(F.lit(kind.name).alias("kind"), at.alias("start"), (at + F.length(m["value"])).alias("end"), m["score"].alias("score"))
        )

    spans = F.transform(F.array(_matches(text, kind)), placed)[0]  # makes the matches once
    return F.when(_possible(text, kind), F.filter(spans, lambda s: s["score"] >= REPORTED)).otherwise(none)


def _possible(text: Column, kind: Kind) -> Column:
    """Whether a text can hold a match; spares most texts the folding."""
    return F.contains(text, F.lit(kind.hint)) & F.rlike(text, F.lit(kind.pattern))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data`` array<struct<kind, start, end, score>> (in place
    of a column of that name): all reported matches in each whole text, by
    kind in the order of ``KINDS`` and then by place.

    Places count characters (code points), the end is exclusive. Matches of one
    kind never overlap, those of different kinds may. Null and empty texts have
    none.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn("personal_data", F.concat(*(_spans(content, k) for k in KINDS)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put the kind in angle brackets, such as ``<EMAIL>``, in the place of
    every reported match. Kinds are masked one after the other, so what
    overlaps an earlier kind is gone already. Null texts stay null."""
    masked = docs
    for kind in KINDS:
        content = F.col(text)
        tag = F.lit(f"<{kind.name.upper()}>")
        parts = F.transform(
            _matches(content, kind), lambda m: F.concat(m["before"], F.when(m["score"] >= REPORTED, tag).otherwise(F.coalesce(m["value"], F.lit(""))))
        )
        masked = masked.withColumn(text, F.when(_possible(content, kind), F.array_join(parts, "")).otherwise(content))
    return masked
