"""Personal data in texts: patterns propose spans, checksums and context confirm them.

Everything here is a Spark SQL expression. A pattern cuts the text into matches and
the gaps between them, and running lengths turn those into positions in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` must not match empty text. ``check`` is a SQL condition on the match
    ``m``; ``score`` is the confidence in a match that passes it, raised by
    ``CONTEXT_GAIN`` if a word of ``context`` stands in the ``CONTEXT_CHARS`` before it.
    """

    name: str
    pattern: str
    check: str
    score: float
    context: str


CONTEXT_CHARS, CONTEXT_GAIN, THRESHOLD = 40, 0.35, 0.5
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
#: Remainder of the account number by 97: country and check digits last, A = 10 ... Z = 35.
_MOD_97 = r"""aggregate(
    split(concat(substr(regexp_replace(m, ' ', ''), 5), substr(regexp_replace(m, ' ', ''), 1, 4)), ''), 0,
    (rest, c) -> CASE WHEN c = '' THEN rest WHEN c <= '9' THEN (rest * 10 + ascii(c) - 48) % 97
                      ELSE (rest * 100 + ascii(c) - 55) % 97 END)"""

# Possessive quantifiers and the look-behinds keep the search linear in long runs of
# one character class; they don't change what is found. ``\G`` allows a match to begin
# where the last one ended.
EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             "true", 0.9, "mail|contact|write|reach")
IP = Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
          "forall(split(m, '[.]'), part -> length(ltrim('0', part)) <= 3 AND int(right(part, 3)) <= 255)",
          0.6, r"ip|address|host|server|login")
CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
            f"length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})",
            0.8, "card|credit|debit|visa|payment|paid")
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
             f"length({_DIGITS}) BETWEEN 8 AND 15", 0.7, "phone|call|tel|mobile|fax|whatsapp")
#: Length of account numbers without blanks, and the countries that use it.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers end where their country's length says, whatever word follows.

    Those of countries that are not listed may have any length.
    """
    known = "|".join("|".join(codes.split()) for codes in _IBAN_COUNTRIES.values())
    forms = [rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
             + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, codes in _IBAN_COUNTRIES.items()]
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


IBAN = Kind("iban", _iban_pattern(),
            f"length(regexp_replace(m, ' ', '')) BETWEEN 15 AND 34 AND {_MOD_97} = 1",
            0.9, "iban|account|bank|transfer")
#: Nine digits in the form of a United States social security number: only its context
#: tells it from other numbers.
SSN = Kind("ssn", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
           "NOT regexp_like(m, '^(000|666|9)|-00-|-0000$')", 0.3, "ssn|social security|taxpayer")

BASE_KINDS = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE_KINDS, IBAN, SSN)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Spans handled in one go: arrays grow by blocks, so time stays in line with their number.
BLOCK = 256
#: Code points in one part of a text, so that a piece is found without reading from the start.
PART = 1024


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _blocks(array: str) -> str:
    """SQL for a non-empty array cut into blocks."""
    return f"transform(sequence(0, (size({array}) - 1) div {BLOCK}), b -> slice({array}, b * {BLOCK} + 1, {BLOCK}))"


def _parts(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).{{1,{PART}}}', 0)"


def _piece(parts: str, start: str, end: str) -> str:
    """SQL for the code points from ``start`` to before ``end`` of a text cut into parts."""
    first = f"({start}) div {PART}"
    return (f"substring(array_join(slice({parts}, int({first} + 1), int(({end} - 1) div {PART} - {first} + 1)), ''), "
            f"({start}) % {PART} + 1, {end} - ({start}))")


def find_spans(text: str, kind: Kind) -> Column:
    """Confirmed spans of one kind in the column named ``text``, by position.

    Matches are leftmost and don't overlap; one that fails its check is dropped
    without another try inside it. ``start`` and ``end`` count code points, ``end``
    is exclusive.
    """
    value, pattern = f"coalesce({text}, '')", _literal(kind.pattern)
    context = _literal(rf"(?i)\b({kind.context})")
    matches = f"""zip_with(regexp_extract_all({value}, {pattern}, 0), split({value}, {pattern}, -1),
                           (m, gap) -> struct(m AS m, gap AS gap))"""
    in_block = f"""aggregate(block, struct(0 AS at, CAST(array() AS array<struct<start:int,end:int>>) AS spans),
      (acc, x) -> struct(
        acc.at + length(x.gap) + coalesce(length(x.m), 0) AS at,
        CASE WHEN x.m IS NULL OR NOT ({kind.check.replace("(m", "(x.m")}) THEN acc.spans
        ELSE concat(acc.spans, array(struct(acc.at + length(x.gap) AS start,
                                            acc.at + length(x.gap) + length(x.m) AS end))) END AS spans))"""
    spans = f"""flatten(aggregate(
      transform({_blocks("found")}, block -> {in_block}),
      struct(0 AS at, CAST(array() AS array<array<struct<start:int,end:int>>>) AS spans),
      (whole, part) -> struct(whole.at + part.at AS at, concat(whole.spans, array(
        transform(part.spans, s -> struct(whole.at + s.start AS start, whole.at + s.end AS end)))) AS spans)).spans)"""
    scored = f"""transform({_let("found", matches, spans)},
      s -> struct({_literal(kind.name)} AS kind, s.start AS start, s.end AS end,
        least(1D, {kind.score}D + CASE WHEN regexp_like(
          {_piece("parts", f"greatest(0, s.start - {CONTEXT_CHARS})", "s.start")}, {context})
          THEN {CONTEXT_GAIN}D ELSE 0D END) AS score))"""
    return F.expr(f"""
    CASE WHEN regexp_like({value}, {pattern})
    THEN filter({_let("parts", _parts(value), scored)}, s -> s.score >= {THRESHOLD}D)
    ELSE CAST(array() AS array<{SPAN}>) END""")


def personal_data(text: str, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All confirmed spans of a text column, by kind as listed, then by position.

    Null and empty texts have none. Spans of different kinds may overlap.
    """
    return F.concat(*[find_spans(text, kind) for kind in kinds])


def masked(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Of overlapping spans the first one, or the longest of those with one start, is
    named; the text that later ones add is removed with it. Null stays null.
    """
    ordered = f"array_sort({spans}, (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start ELSE b.end - a.end END)"
    in_block = f"""aggregate(block, struct(CAST(array() AS array<string>) AS done, whole.at AS at),
      (acc, s) -> CASE WHEN s.start < acc.at THEN struct(acc.done AS done, greatest(acc.at, s.end) AS at)
        ELSE struct(concat(acc.done, array({_piece("parts", "acc.at", "s.start")}, '<', s.kind, '>')) AS done,
                    s.end AS at) END)"""
    joined = _let("part", in_block, "struct(concat(whole.done, array(array_join(part.done, ''))) AS done, part.at AS at)")
    result = f"""aggregate({_blocks("ordered")}, struct(CAST(array() AS array<string>) AS done, 0 AS at),
      (whole, block) -> {joined},
      whole -> concat(array_join(whole.done, ''), substring({text}, whole.at + 1)))"""
    return F.expr(f"""
    CASE WHEN {text} IS NULL OR size({spans}) = 0 THEN {text}
    ELSE {_let("parts", _parts(text), _let("ordered", ordered, result))} END""")
