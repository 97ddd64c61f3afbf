r"""Personal data in texts: patterns propose spans, checksums confirm, context words score.

Everything is a column expression, so texts never leave the JVM. The patterns
are possessive and start only where a run of their characters starts (``\G``
is the end of the match before), so they take time in proportion to the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an international account number by country, check digits included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_LENGTHS.items())

# Kinds in the order in which spans with the same start are listed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# A text without this character has no span of the kind.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
# Words within 40 characters that make a span more certain.
CONTEXT = {
    "email": "mail|e-mail|email|contact|kontakt|correo|courriel",
    "ip": "ip|server|host|address|adresse",
    "card": "card|visa|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|teléfono",
    "iban": "iban|bank|account|konto|compte|cuenta",
}
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return passes_luhn(_digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    return passes_mod97(text) if kind == "iban" else F.lit(True)


def _spans(kind: str, found: Column, gaps: Column) -> Column:
    """Confirmed spans of one kind from its matches and the text around them."""
    count = F.size(found)
    around = F.arrays_zip(found.alias("text"), F.slice(gaps, F.lit(1), count).alias("before"),
                          F.slice(gaps, F.lit(2), count).alias("after"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double,text:string>>")

    def step(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["before"])
        near = F.concat(F.right(one["before"], F.lit(40)), F.lit(" "), F.left(one["after"], F.lit(40)))
        score = F.when(near.rlike(rf"(?i)\b(?:{CONTEXT[kind]})\b"), 0.95).otherwise(
            0.8 if kind in ("email", "card", "iban") else 0.6)
        span = F.struct(start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        (start + F.length(one["text"])).alias("end"), score.alias("score"), one["text"].alias("text"))
        return F.struct((start + F.length(one["text"])).alias("at"),
                        F.when(_confirmed(kind, one["text"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(count > 0, F.aggregate(around, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
                  ).otherwise(empty)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` to ``docs``: the spans found in ``text``, by start and then kind.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``rank``
    (place of its kind in ``PATTERNS``), ``kind``, ``score`` (0 to 1) and
    ``text``. Spans of different kinds may overlap. A null or empty text has
    none. Other columns pass through; one named ``personal_data`` is replaced.
    """
    names = docs.columns
    text = F.coalesce("text", F.lit(""))
    matches = {k: F.regexp_extract_all(text, F.lit(f"({p})"), F.lit(1)) for k, p in PATTERNS.items()}
    none = F.array().cast("array<string>")
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), text.alias("text"), *(
        (F.when(text.contains(_NEEDS[k]), m).otherwise(none) if k in _NEEDS else m).alias(k) for k, m in matches.items()))
    cut = found.select("*", *(F.when(F.size(k) > 0, F.split("text", p, -1)).otherwise(none).alias(f"around_{k}")
                              for k, p in PATTERNS.items()))
    spans = reduce(F.concat, (_spans(k, F.col(k), F.col(f"around_{k}")) for k in PATTERNS))
    return cut.select(*(F.col("row")[c].alias(c) for c in names if c != "personal_data"),
                      F.array_sort(spans).alias("personal_data"))


def of_kind(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace the personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the first one names the replacement and all of them
    go. Texts without personal data, null texts included, stay as they are.
    """
    text = F.col("text")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        new = F.array(F.substr(text, state["at"] + 1, span["start"] - state["at"]),
                      F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1))

    clean = F.when(F.size("personal_data") > 0, F.aggregate("personal_data", begin, step, finish)).otherwise(text)
    return find_personal_data(docs).withColumn("text", clean).select(*docs.columns)
