"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

`find_personal_data` lists e-mail and IP addresses, payment cards (Luhn) and
international phone numbers whenever they pass their check. Account numbers
(IBAN, mod-97), national ids and local phone numbers are easier to mistake, so
they are listed only if their score reaches `min_score`; a word such as "call"
shortly before a span raises its score.

Patterns start only where a run of their characters starts (or where the last
match ended) and never give characters back, so a very long run without a
match is read once. A NULL text is empty and holds nothing. Every row is read
by itself: repeated rows give repeated results, an empty table an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.text import let, read_documents, spans

#: Length of an account number (IBAN) without spaces -> the country codes that prescribe it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "AX DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TF TD WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban() -> str:
    """Account numbers in groups of four, each as long as its country prescribes, whatever follows."""
    kinds = []
    for length, codes in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        kinds.append(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


BASE_KINDS = ["email", "ip", "card", "phone"]
#: kind -> (text must contain, pattern, score of a confirmed span, words that raise it)
KINDS = {
    "email": (
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, "mail|contact|write",
    ),
    "ip": ("[0-9]\\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|host|server"),
    # the run before it has to end and 12 digits to follow, so that tables of short numbers propose little
    "card": ("[0-9]", r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){12})[0-9]++(?:[ -][0-9]++)*+", 0.7, "card|visa|pay|credit"),
    "phone": ("\\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|call|tel|fax|mobile"),
    "iban": (
        "[A-Z]{2}[0-9]{2}",
        _iban(),
        0.8, "iban|account|bank|transfer",
    ),
    "national_id": ("[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, "ssn|social security|tax id"),
    "local_phone": (
        "[0-9]{3}[ -]", r"(?<![0-9+-])\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9-])", 0.4, "phone|call|tel|fax|mobile"
    ),
}
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.6
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 when read as a number and divided by 97."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    """The check that a proposed span of this kind must pass."""
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(12, 19) & luhn(_digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    if kind == "iban":
        account = F.replace(hit, F.lit(" "), F.lit(""))
        return mod97(account)
    return F.lit(True)


def _found(text: Column, kind: str) -> Column:
    """Scored, confirmed spans of one kind, as array<struct<start, rank, end, kind, score>>."""
    gate, pattern, score, near = KINDS[kind]

    def scored(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"),
            F.lit(list(KINDS).index(kind)).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.when(s["before"].rlike(rf"(?i)\b(?:{near})"), F.lit(min(1.0, score + CONTEXT_SCORE))).otherwise(F.lit(score)).alias("score"),
        )

    proposed = F.filter(spans(text, pattern, context=CONTEXT_CHARS), lambda s: _confirmed(kind, s["hit"]))
    out = F.transform(proposed, scored)
    if kind not in BASE_KINDS:
        out = F.filter(out, lambda s: s["score"] >= MIN_SCORE)
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,score:double>>)")
    return F.when(text.rlike(gate), out).otherwise(none)


def find_personal_data(text: Column) -> Column:
    """All personal data of a text in reading order: array<struct<start, rank, end, kind, score>>, in code points."""
    body = F.coalesce(text, F.lit(""))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,score:double>>)")
    every = F.concat(*[_found(body, kind) for kind in KINDS])
    return F.when(body.rlike("[@0-9]"), F.sort_array(every)).otherwise(none)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document of the corpus."""
    docs = read_documents(spark, folder)

    def digest(found: Column) -> Column:
        base = F.filter(found, lambda s: s["rank"] < len(BASE_KINDS))
        kinds = F.transform(base, lambda s: s["kind"])
        counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
        best = F.coalesce(F.array_max(F.transform(found, lambda s: s["score"])), F.lit(0.0))
        return F.struct(*counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(found).alias("spans"), best.alias("score"))

    return docs.select("doc_id", let(find_personal_data(docs["text"]), digest).alias("pii")).select("doc_id", "pii.*")
