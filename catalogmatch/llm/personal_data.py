"""Find personal data in text with Spark's own functions.

Regular expressions propose spans, checksums (Luhn for payment cards, mod 97
for bank accounts) and value checks confirm them, and words just before a span
raise its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch.llm.spans import located


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    #: Score of a confirmed span without any context.
    score: float
    #: Words that make the span likelier when they stand just before it.
    context: str
    #: A character that every match has, if few texts have it; the others skip the expression.
    needs: str = ""


#: Characters of a bank account number, and the countries whose numbers are that long.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in ACCOUNT_LENGTHS.items())

# Quantifiers are possessive, and a candidate starts where a run of its characters starts or where the
# last match ended, so the time is linear in the text even for long runs. A card is a whole run of digits.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|host|server"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", 0.9, "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security|tax|id"),
)
#: What context words just before a span, or before the list that it is in, add to its score.
CONTEXT_BONUS = 0.3
#: Spans of a lower score are not reported.
LEAST_SCORE = 0.5

_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _mod97(account: Column) -> Column:
    """The remainder that proves a bank account number: 1 if it is right."""
    digits = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(digits, 5, 40), F.substring(digits, 1, 4))
    return F.aggregate(
        F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def _confirmed(kind: str, found: Column) -> Column:
    """Whether the value of a match is possible."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return _mod97(found) == 1 if kind == "iban" else F.lit(True)


def personal_data(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start, end and score of each piece of personal data in a text.

    Spans are ordered by kind as in ``KINDS``, then by start; spans of one kind
    never overlap. A null or empty text has none. ``keep`` names the columns to
    return beside it, all by default; a column named ``spans`` is replaced.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() != "spans"]
    body = F.col("__body")
    matches = [
        F.regexp_extract_all(F.when(body.contains(k.needs), body).otherwise("") if k.needs else body, F.lit(k.pattern), F.lit(0)).alias(f"__{k.name}")
        for k in KINDS
    ]
    found = documents.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__body")).select(*kept, "__body", *matches)

    def spans(kind: Kind) -> Column:
        scored = F.transform(
            F.filter(located(body, kind.pattern, F.col(f"__{kind.name}")), lambda s: _confirmed(kind.name, s["found"])),
            lambda s: F.struct(
                F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                (F.lit(kind.score) + F.when(s["before"].rlike(rf"(?i)\b(?:{kind.context})\b"), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
            ),
        )
        return F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)

    return found.select(*kept, F.concat(*[spans(k) for k in KINDS]).alias("spans"))
