r"""Find and mask personal data with column expressions.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for
IBANs) confirm them, and words shortly before a span adjust its score.

Four kinds are certain by form and always reported: ``email``, ``ip``,
``card`` and ``phone``. Three more need a score of ``LEAST_SCORE``: ``iban``,
``short_card`` (13 to 15 digits passing Luhn) and ``local_phone`` (no country
code), the last two only near a word such as "card" or "tel".

Offsets count code points from 0, ends exclusive. Spans of one kind never
overlap; those of different kinds may. Null and empty texts have no spans.

The patterns start only where a run of their characters starts or the last
match ended (``\G``) and give nothing back, which finds the same matches as
the plain patterns in time linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
DIGITS = r"(?:\G|(?<![0-9]))[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO DZ GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """An IBAN in groups of four, as long as its country's are; those of other countries end with the last group that fits."""
    ways = [
        f"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, names in IBAN_COUNTRIES.items()
    ]
    listed = "|".join(" ".join(IBAN_COUNTRIES.values()).split())
    other = f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}+(?: ?[A-Z0-9]{{1,3}})?+"
    return f"(?<![A-Za-z0-9])(?:{'|'.join([*ways, other])})(?![A-Za-z0-9])"


IBAN = _iban_pattern()

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "local_phone")
CONTEXT_CHARS = 40
CONTEXT = {
    "iban": r"(?i)\b(iban|bank|account|konto|compte|cuenta)\b",
    "short_card": r"(?i)\b(card|credit|amex|visa|karte|carte|tarjeta)\b",
    "local_phone": r"(?i)\b(phone|tel|telephone|mobile|call|telefon|téléphone|teléfono)\b",
}
#: Score by form and checksum alone; a context word adds CONTEXT_SCORE.
FORM_SCORE = {"iban": 0.7, "short_card": 0.4, "local_phone": 0.2}
CONTEXT_SCORE = 0.4
LEAST_SCORE = 0.6

_SPAN = "array<struct<start:int,end:int,found:string>>"


def _found(text: Column, pattern: str, hint: Column) -> Column:
    """Matches with their offsets, taken from the lengths of matches and of the gaps between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("found"))

    def place(done, pair):
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found")))
        return F.struct(end.alias("at"), F.concat(done["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    spans = F.aggregate(pairs, start, place, lambda done: done["spans"])
    return F.when(hint, F.filter(spans, lambda s: s["found"].isNotNull())).otherwise(F.array().cast(_SPAN))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total, place):
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN without blanks passes its check: letters count 10 to 35, the remainder is 1."""
    turned = F.split(F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4)), "")

    def add(rest, sign):
        value = F.when(sign.between("0", "9"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), add) == 1


def _octet(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+", "")
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


def _scored(text: Column, kind: str, spans: Column) -> Column:
    """The spans whose score, with the words before them, is high enough."""
    def enough(s):
        before = F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS)))
        near = F.when(before.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return near + F.lit(FORM_SCORE[kind]) >= LEAST_SCORE

    return F.filter(spans, enough)


def with_spans(docs: DataFrame, text: str = "text", prefix: str = "_pii_") -> DataFrame:
    """``docs`` with one column ``<prefix><kind>`` of spans (start, end, found) for each kind."""
    t = F.coalesce(F.col(text), F.lit(""))
    runs = docs.withColumns({
        f"{prefix}email": _found(t, EMAIL, t.contains("@")),
        f"{prefix}ip": _found(t, IP, t.rlike(r"[0-9]\.[0-9]")),
        f"{prefix}phone": _found(t, PHONE, t.rlike(r"\+[0-9]")),
        f"{prefix}runs": _found(t, DIGITS, t.rlike(r"[0-9][0-9 -]{5}")),
        f"{prefix}iban": _found(t, IBAN, t.rlike(r"[A-Z]{2}[0-9]{2}")),
    })
    size = lambda s: F.length(_digits(s["found"]))
    spans = {k: F.col(f"{prefix}{k}") for k in ("email", "ip", "phone", "runs", "iban")}
    out = {
        "ip": F.filter(spans["ip"], lambda s: F.forall(F.split(s["found"], r"\."), _octet)),
        "card": F.filter(spans["runs"], lambda s: F.when(size(s).between(16, 19), luhn(_digits(s["found"]))).otherwise(False)),
        "phone": F.filter(spans["phone"], lambda s: size(s).between(8, 15)),
        "iban": _scored(t, "iban", F.filter(spans["iban"], lambda s: mod97(F.replace(s["found"], F.lit(" "))))),
        "short_card": _scored(t, "short_card", F.filter(spans["runs"], lambda s: F.when(size(s).between(13, 15), luhn(_digits(s["found"]))).otherwise(False))),
        "local_phone": _scored(t, "local_phone", F.filter(spans["runs"], lambda s: size(s).between(7, 12))),
    }
    return runs.withColumns({f"{prefix}{k}": c for k, c in out.items()}).drop(f"{prefix}runs")


def _listed(kinds: tuple[str, ...], prefix: str) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    def of(kind: str) -> Column:
        return F.transform(F.col(f"{prefix}{kind}"), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of, kinds)), ",")


def span_summary(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of spans of each certain kind, a digest of those and the list of all spans."""
    found = with_spans(docs.select(key, text), text)
    return found.select(
        key,
        *[F.size(f"_pii_{k}").cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(BASE_KINDS, "_pii_"), 256).alias("base_sha256"),
        _listed(KINDS, "_pii_").alias("spans"),
    )


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; overlapping spans become one."""
    found = with_spans(docs, text)
    t = F.col(text)

    def labelled(kind: str) -> Column:
        return F.transform(F.col(f"_pii_{kind}"), lambda s: F.struct(s["start"], s["end"], F.lit(f"[{kind}]").alias("label")))

    spans = F.array_sort(F.concat(*map(labelled, KINDS)))

    def step(done, s):
        apart = s["start"] >= done["at"]
        gap = F.substring(t, done["at"] + 1, s["start"] - done["at"])
        pieces = F.when(apart, F.concat(done["pieces"], F.array(gap, s["label"]))).otherwise(done["pieces"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), pieces.alias("pieces"))

    def finish(done):
        return F.concat(F.array_join(done["pieces"], ""), F.substring(t, done["at"] + 1, F.length(t)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(t)
    return found.select(*[masked.alias(c) if c == text else F.col(c) for c in docs.columns])
