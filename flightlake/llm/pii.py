"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text finds the characters and words that personal data
cannot do without: at-signs, plus signs, digits, schemes and identifier cues. From each
anchor a local parser expands to the left and right, fixes the boundaries and validates
what it found. Spans are code-point offsets, end exclusive. Spans of one kind never overlap.

An account or secret follows its cue, as in ``token = ...``, and must have the form of one: an
IBAN its check digits, an account number at least five digits, a secret letters mixed with digits
or, from eight characters on, with other signs. Plain words after a cue are no secrets.

Null and empty texts have no spans. Texts of any length are read whole, in time in proportion to it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Kinds defined by their written form alone.
FORM_KINDS = KINDS[:4]

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

#: Words that announce a secret, and those that announce an account identifier.
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")
NUMBER_CUES = ("account", "iban", "ssn", "passport")

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
SCHEME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
REST_OF_URL = re.compile(r"://[^\s<>\"'|]*[^\s<>\"'|.,;:!?)\]]")
AFTER_CUE = re.compile(r"[A-Za-z_]{0,30}(?: (?:number|no\.?))?[ \t]{0,3}[:=#][ \t]{0,3}[\"']?")
SECRET = re.compile(r"[^\s\"'|,;]{4,}")
ACCOUNT_NUMBER = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]|[A-Z]){4,29}(?![A-Za-z0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban_end(text: str, start: int) -> int | None:
    """Where the longest IBAN with right check digits ends; words in capitals may follow it."""
    if not (found := IBAN.match(text, start)):
        return None
    for end in range(found.end(), start + 14, -1):
        number = text[start:end].replace(" ", "")
        if text[end - 1] != " " and len(number) >= 15 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return end
    return None


def _is_secret(text: str) -> bool:
    letters = any(map(str.isalpha, text))
    signs = len(text) >= 8 and any(c in "!#$%&*+?@^~" for c in text)
    return any(c in "0123456789" for c in text) and (letters or len(text) >= 6) or letters and signs


class _Finder:
    """Spans of one text; ``ends`` holds how far each kind has been read."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
        self.ends = dict.fromkeys(KINDS, 0)
        self.last_at = 0
        self.plain_until = 0

    def email(self, at: int) -> None:
        left = max(self.ends["email"], self.last_at)
        self.last_at = at + 1
        start = left + len(self.text[left:at].rstrip(LOCAL_CHARS))
        if start < at and (domain := DOMAIN.match(self.text, at)):
            self._add("email", start, domain.end())

    def digit(self, at: int) -> None:
        if at >= self.ends["ip"]:
            if found := IP.match(self.text, at):
                self._add("ip", at, found.end(), all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found.groups()))
            else:
                self.ends["ip"] = DIGITS.match(self.text, at).end()
        if at >= self.ends["card"] and (found := CARD.match(self.text, at)):
            digits = found[0].replace(" ", "").replace("-", "")
            self._add("card", at, found.end(), 16 <= len(digits) <= 19 and _luhn(digits))

    def phone(self, at: int) -> None:
        if at >= self.ends["phone"] and (found := PHONE.match(self.text, at)):
            self._add("phone", at, found.end(), 8 <= sum(c in "0123456789" for c in found[0]) <= 15)

    def url(self, at: int) -> None:
        if at < self.ends["url"]:
            return
        left = max(self.ends["url"], at - 20)
        start = left + len(self.text[left:at].rstrip(SCHEME_CHARS))
        if start < at and (rest := REST_OF_URL.match(self.text, at)):
            self._add("url", start, rest.end())

    def _identifier(self, at: int) -> int | None:
        """Where the identifier starts that the cue at ``at`` announces."""
        alone = at == 0 or not self.text[at - 1].isalnum()
        found = AFTER_CUE.match(self.text, at) if alone and at >= self.ends["account"] else None
        return found.end() if found else None

    def secret(self, at: int) -> None:
        """The span is the secret, without its cue and without a full stop or bracket after it."""
        start = self._identifier(at)
        if start is None or start < self.plain_until or not (found := SECRET.match(self.text, start)):
            return
        end = start + len(found[0].rstrip(".:)]}>"))
        if _is_secret(self.text[start:end]):
            self._add("account", start, end)
        else:
            self.plain_until = found.end()  # no part of it can be a secret either

    def account(self, at: int) -> None:
        start = self._identifier(at)
        if start is None:
            return
        end = _iban_end(self.text, start)
        if end is None and (found := ACCOUNT_NUMBER.match(self.text, start)) and sum(c in "0123456789" for c in found[0]) >= 5:
            end = found.end()
        if end is not None:
            self._add("account", start, end)

    def _add(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        self.ends[kind] = end
        if valid:
            self.spans[kind].append((start, end))


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for sign, parser in (("@", _Finder.email), ("+", _Finder.phone), ("://", _Finder.url)):
        automaton.add_word(sign, (parser, len(sign)))
    for digit in "0123456789":
        automaton.add_word(digit, (_Finder.digit, 1))
    for cues, parser in ((SECRET_CUES, _Finder.secret), (NUMBER_CUES, _Finder.account)):
        for cue in cues:
            for written in (cue, cue.capitalize(), cue.upper()):
                automaton.add_word(written, (parser, len(written)))
    automaton.make_automaton()
    return automaton


def spans_in(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each span, by kind in the order of ``KINDS``, then by start."""
    if not text:
        return []
    finder = _Finder(text)
    for last, (parser, length) in _anchors().iter(text):
        parser(finder, last - length + 1)
    return [(kind, start, end) for kind, found in finder.spans.items() for start, end in found]


def _find_spans(texts: pa.Array) -> pa.Array:
    found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans_in(text.as_py())] for text in texts]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array(found, pa.list_(span))


def find_spans(text: Column) -> Column:
    """The spans of each text, as an array of (kind, start, end)."""
    return F.arrow_udf(_find_spans, SPAN_TYPE)(text)


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind; of overlapping spans the first counts."""
    if text is None:
        return None
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans_in(text)):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
            done = end
        elif end > done:
            done = end
    return "".join([*parts, text[done:]])


def _mask(texts: pa.Array) -> pa.Array:
    return pa.array((masked(text.as_py()) for text in texts), pa.string())


def mask(text: Column) -> Column:
    """Each text with its personal data replaced by placeholders such as ``<EMAIL>``; null stays null."""
    return F.arrow_udf(_mask, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each written form, their digest, and all spans listed."""
    found = docs.select("doc_id", find_spans(F.col("text")).alias("found"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in FORM_KINDS]
    by_form = F.filter("found", lambda s: s["kind"].isin(*FORM_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def run_personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data_report(spark.read.parquet(f"{folder}/documents.parquet"))
