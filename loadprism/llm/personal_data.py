"""Personal data found by anchors: an Aho-Corasick automaton spots at-signs,
schemes, digits, plus signs and cue words in one pass, and a small local parser
expands each into a span and checks it.

Spans are in code points, end exclusive.  Spans of one kind never overlap: the
leftmost wins, and one that fails its check is dropped with its characters.
Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadprism.llm.text_encoder import slices

KINDS = ("email", "ip", "card", "phone", "secret", "login", "account")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What follows a cue word: a credential, or the number of an account.
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_./+=-]{8,})")
#: Words and signs that lead from a cue to its number.
LINK = r"(?:\s{0,3}(?:number|no\.?|#|is\b|was\b|[:=])){0,4}"
#: An account number is one run, or groups of digits that blanks or hyphens part.
ACCOUNT = re.compile(
    LINK + r"\s{0,3}((?:[A-Z]{2}[ \xa0-]?)?(?=(?:[ \xa0-]?[0-9]){7})[0-9]{1,6}(?:[ \xa0-][0-9]{2,12}){1,8}(?![0-9A-Z])"
    r"|(?:[A-Z]{2})?[0-9][0-9A-Z-]{6,32})",
    re.I,
)
#: Length of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        33: "RU",
    }.items()
    for country in countries.split()
}
#: An IBAN in one run or in its printed groups of four.
IBAN = re.compile(
    LINK + r"?\s{0,3}([A-Z]{2}[0-9]{2}(?:[ \xa0-]?[0-9A-Z]{4}){2,7}(?:[ \xa0-]?[0-9A-Z]{1,3})?)", re.I | re.A
)
#: What follows a scheme when the address holds a user's name and password.
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/]+")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api key", "access_key")
ACCOUNT_CUES = ("account", "iban", "passport", "ssn")


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(word, (kind, len(word)))
    for kind, cues in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for cue in cues:
            for word in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_end(text: str, start: int, limit: int) -> int | None:
    """Where the IBAN at ``start`` ends by its country's length, if a number ends there."""
    left = IBAN_LENGTHS.get(text[start : start + 2].upper(), 0)
    for end in range(start + 1, limit + 1):
        left -= text[end - 1].isalnum()
        if not left:
            return None if text[end : end + 1].isalnum() else end
    return None


def passes_iban(number: str) -> bool:
    """The check digits of an IBAN."""
    letters = "".join(filter(str.isalnum, number))
    return int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97 == 1


def find_spans(text: str, automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start, then by kind as in KINDS."""
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on

    def numbers(at: int) -> None:
        if at >= done["card"]:
            found = CARD.match(text, at)
            done["card"] = found.end() if found else at + 1
            if found:
                digits = found[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", at, found.end()))
        if at >= done["ip"]:
            found = IP.match(text, at)
            done["ip"] = (found or DIGITS.match(text, at)).end()
            if found and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")):
                spans.append(("ip", at, found.end()))

    def email(at: int) -> None:
        start = at
        while start > done["email"] and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append(("email", start, found.end()))
            done["email"] = found.end()

    def phone(at: int) -> None:
        found = PHONE.match(text, at) if at >= done["phone"] else None
        if found:
            done["phone"] = found.end()
            if 10 <= sum(map(str.isdigit, found[0])) <= 15:
                spans.append(("phone", at, found.end()))

    def account(at: int, cue: str) -> None:
        iban = IBAN.match(text, at)
        if iban and (end := iban_end(text, *iban.span(1))):
            done["account"] = end
            if passes_iban(text[iban.start(1) : end]):
                spans.append(("account", iban.start(1), end))
        elif found := ACCOUNT.match(text, at):
            done["account"] = found.end()
            if cue.lower() != "iban" or found[1][0].isdigit():  # else an IBAN of a wrong length
                spans.append(("account", *found.span(1)))

    for last, (kind, length) in automaton.iter(text):
        at = last + 1 - length
        if kind == "digit":
            numbers(at)
        elif kind == "email":
            email(at)
        elif kind == "phone":
            phone(at)
        elif at < done[kind]:
            continue
        elif kind == "account":
            account(last + 1, text[at : last + 1])
        else:
            pattern, start = (SECRET, last + 1) if kind == "secret" else (LOGIN, at)
            if found := pattern.match(text, start):
                done[kind] = found.end()
                spans.append((kind, *found.span(found.re.groups)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``spans`` (kind, start, end) and the ``redacted`` text."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = source.schema["doc_id"].dataType
    kind = to_arrow_type(key)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for keys, texts in slices(batches):
            found = [find_spans(t, automaton) for t in texts]
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found]
            redacted = [redact(t, s) for t, s in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), pa.array(rows, span), pa.array(redacted, pa.string())], ["doc_id", "spans", "redacted"]
            )

    spans = "array<struct<kind: string, start: long, end: long>>"
    return source.mapInArrow(run, f"doc_id {key.simpleString()}, spans {spans}, redacted string")


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` replaced; null stays null."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            texts = [t and redact(t, find_spans(t, automaton)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
