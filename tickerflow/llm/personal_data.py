"""Personal data in texts, found with Spark SQL functions only.

Regular expressions propose spans, checksums and range checks confirm them,
and words nearby raise the score of a span.  Four base kinds (email, ip,
card, phone) are kept whenever they are valid; the further kinds (iban,
national_id) are kept from a score of ``MIN_SCORE``.

The patterns take runs of characters possessively and start only where a run
starts, which finds the same matches as the plain forms but reads long runs
once.  ``\\G`` lets a match start right after the one before it.

Account numbers (iban) end where the length of their country says, since the
next word may look like more of the number.  They are confirmed before any is
matched, so that a code that only looks like the start of one hides no number
after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.6
CONTEXT_CHARS = 40
#: Country codes by the length of the country's account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN_START, _IBAN_END = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})", r"(?![A-Za-z0-9])"
_ACCOUNTS = "_personal_data_accounts"


def _iban_pattern() -> str:
    """Account numbers as group 1 of an empty match, so that they may overlap; other codes take the whole run."""
    known = {length: codes.replace(" ", "|") for length, codes in IBAN_COUNTRIES.items()}
    forms = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in known.items()]
    forms.append(rf"(?!{'|'.join(known.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+")
    return rf"{_IBAN_START}(?=((?:{'|'.join(forms)}){_IBAN_END}))"


@dataclass(frozen=True)
class Kind:
    """One kind of span: its pattern, a cheap text that every match holds, and its scores."""

    name: str
    pattern: str
    hint: str | None
    score: float
    context: str
    base: bool = True


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         r"mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.7, r"\bip\b|address|host|server|login"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+", None, 0.8, r"card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, r"phone|call|mobile|fax|telefon|tel\b"),
    Kind("iban", _iban_pattern(), None, 0.8, r"iban|account|bank|konto|cuenta|compte", False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.4,
         r"ssn|social security|national id|tax id", False),
)
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number without blanks leaves remainder 1 modulo 97."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        value = F.conv(F.substring(turned, place, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits) <= 19, luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _with_accounts(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with a pattern of the valid account numbers in the text; null where there are none."""
    pattern = next(kind.pattern for kind in KINDS if kind.name == "iban")
    numbers = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)))
    rows = rows.withColumn(_ACCOUNTS, F.filter(numbers, lambda n: mod97_valid(F.replace(n, F.lit(" "), F.lit("")))))
    return rows.withColumn(_ACCOUNTS, F.when(F.size(_ACCOUNTS) > 0, F.concat(
        F.lit(f"{_IBAN_START}(?:"), F.array_join(_ACCOUNTS, "|"), F.lit(f"){_IBAN_END}"))))


def _pattern(kind: Kind) -> Column:
    return F.col(_ACCOUNTS) if kind.name == "iban" else F.lit(kind.pattern)


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, _pattern(kind), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.hint)), found) if kind.hint else found


def _spans(kind: Kind, matches: Column, gaps: Column) -> Column:
    """Confirmed spans from the matches and the text between them; offsets are code points."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def step(state: Column, i: Column) -> Column:
        match, before, after = F.get(matches, i), F.get(gaps, i), F.get(gaps, i + 1)
        start = state["at"] + F.length(before)
        end = start + F.length(match)
        near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))
        kept = _valid(kind.name, match) & (F.lit(kind.base) | (score >= MIN_SCORE))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), start, step,
                                                   lambda state: state["spans"])).otherwise(empty)


def find_personal_data(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``spans array<struct<kind, start, end, score>>``.

    Spans are ordered by kind (as in ``KINDS``) and start; ends are
    exclusive.  A null or empty text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _with_accounts(docs.select(*keep, text.alias("_text")), F.col("_text"))
    rows = rows.select("*", *[_matches(F.col("_text"), k).alias(f"_{k.name}") for k in KINDS])
    rows = rows.select("*", *[F.when(F.size(f"_{k.name}") > 0, F.split("_text", _pattern(k), -1)).alias(f"_{k.name}_gaps")
                              for k in KINDS])
    return rows.select(*keep, F.concat(*[_spans(k, F.col(f"_{k.name}"), F.col(f"_{k.name}_gaps"))
                                         for k in KINDS]).alias("spans"))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every confirmed span of the text replaced by its kind in brackets, one kind after another.

    National ids, which need context words, are replaced only where such a
    word stands in the text.  A null text stays null.
    """
    columns, found = docs.columns, "_personal_data_matches"
    for kind in KINDS:
        text = F.col(text_col)
        confirmed = F.lit(True) if kind.score >= MIN_SCORE else F.lower(text).rlike(kind.context)
        if kind.name == "iban":
            docs = _with_accounts(docs, text)
        # Matches get a column of their own, so that the text's expression is never nested in itself.
        docs = docs.withColumn(found, _matches(text, kind)).withColumn(text_col, F.when(
            (F.size(found) > 0) & confirmed, _masked(kind, F.col(found), F.split(text, _pattern(kind), -1))).otherwise(text))
    return docs.select(*columns)


def _masked(kind: Kind, matches: Column, gaps: Column) -> Column:
    """The text put together again, with a mask in place of each confirmed match."""
    masks = F.transform(matches, lambda m: F.when(_valid(kind.name, m), f"[{kind.name.upper()}]").otherwise(m))
    return F.array_join(F.transform(F.arrays_zip(gaps.alias("gap"), masks.alias("mask")), lambda pair: F.concat(
        F.coalesce(pair["gap"], F.lit("")), F.coalesce(pair["mask"], F.lit("")))), "")
