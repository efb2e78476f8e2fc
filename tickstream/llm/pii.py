"""Personal data and secrets in texts: patterns propose spans, checksums confirm them, and words
nearby adjust the score of those that no checksum settles."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from tickstream.llm.texts import map_texts

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: what fails at its start fails there too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN, without spaces, has the remainder that its check digits give it."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses. The search goes from one @ to the next and looks back from it,
    so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        # Digits are at most every other character.
        if 16 <= m.end() - m.start() <= 37:
            digits = "".join(_DIGITS.findall(m.group()))
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGITS.findall(m.group())) <= 15:
            yield m.span()


@dataclass(frozen=True)
class Scored:
    """A kind whose spans need a score of 1: ``base`` for the form, and 0.5 more where one
    of ``context`` stands within 40 characters before the span."""

    pattern: re.Pattern
    base: float
    context: re.Pattern

    def spans(self, text: str) -> Iterator[Span]:
        for m in self.pattern.finditer(text):
            near = text[max(0, m.start() - 40):m.start()]
            if self.base + 0.5 * bool(self.context.search(near)) >= 1 and self.confirmed(m.group()):
                yield m.span()

    def confirmed(self, found: str) -> bool:
        return True


#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


class Account(Scored):
    """Account numbers. The country tells the length, so that text may follow."""

    def spans(self, text: str) -> Iterator[Span]:
        for m in self.pattern.finditer(text):
            rest = _REST_OF_IBAN.get(m.group(1))
            whole = rest and rest.match(text, m.end())
            if whole and mod97(text[m.start():whole.end()].replace(" ", "")):
                yield m.start(), whole.end()


#: What follows the country and the check digits: groups of four, with or without spaces.
_REST_OF_IBAN = {country: re.compile(
    r"(?: ?[A-Z0-9]{4}){%d}" % (length // 4 - 1)
    + (r" ?[A-Z0-9]{%d}" % (length % 4) if length % 4 else "") + r"(?![A-Za-z0-9])")
    for country, length in IBAN_LENGTHS.items()}


class ShortCard(Scored):
    def confirmed(self, found: str) -> bool:
        return luhn("".join(_DIGITS.findall(found)))


class Secret(Scored):
    def confirmed(self, found: str) -> bool:
        return bool(_DIGITS.search(found)) and not found.isdigit()


def _any_of(*words: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(words) + r")\b", re.IGNORECASE)


_CREDENTIAL = _any_of(r"(?:\w+_)?(?:key|token|secret|password|passwd|pwd|credentials?)",
                      "apikey", "bearer")
#: Settled by form and checksum alone, in the order in which spans are listed.
PROVEN = {"email": emails, "ip": ips, "card": cards, "phone": phones}
SCORED = {
    "iban": Account(re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])"), 1.0, _any_of("iban")),
    # Cards of 14 and 15 digits. One number in ten passes the checksum by chance.
    "short_card": ShortCard(
        re.compile(r"(?<![0-9])[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5}(?![0-9])"),
        0.5, _any_of("card", "credit", "amex", "american express", "diners", "karte", "carte",
                     "tarjeta")),
    "national_phone": Scored(
        re.compile(r"(?<![+0-9)] )(?<![+0-9.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3}[ .-]?[0-9]{3,4}\b"),
        0.5, _any_of("phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone",
                     "teléfono")),
    "national_id": Scored(
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        0.5, _any_of("ssn", "social security", "national id", "tax id")),
    # Letters and digits without a space, where a word before them says what they are.
    "secret": Secret(re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"),
                     0.5, _CREDENTIAL),
    "private_key": Scored(re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
                          1.0, _CREDENTIAL),
}


def _clear_of(spans: list[Span]) -> Callable[[Span], bool]:
    """A test of whether a span touches none of ``spans``, in a search by halves."""
    spans = sorted(spans)
    starts = [start for start, _ in spans]
    ends = list(accumulate((end for _, end in spans), max))

    def clear(span: Span) -> bool:
        before = bisect_left(starts, span[1])
        return not before or ends[before - 1] <= span[0]

    return clear


def find_spans(text: str) -> dict[str, list[Span]]:
    """Spans by kind, in code points, the end left out. Kinds are searched separately; a
    scored span that touches a proven one is dropped."""
    found = {kind: list(search(text)) for kind, search in PROVEN.items()}
    clear = _clear_of([s for spans in found.values() for s in spans])
    for kind, search in SCORED.items():
        found[kind] = list(filter(clear, search.spans(text)))
    return found


def _listed(found: dict[str, list[Span]], kinds) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in found[kind])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, the number of proven spans per kind, a digest of
    their list, and ``spans``, all spans as ``kind:start:end``, joined by commas.

    NULL and empty texts have no spans; repeated rows get equal results.
    """
    def of_text(text: str) -> tuple:
        found = find_spans(text)
        digest = hashlib.sha256(_listed(found, PROVEN).encode()).hexdigest()
        return (*(len(found[k]) for k in PROVEN), digest, _listed(found, found))

    return map_texts(docs, [id_col], text_col,
                     {**{f"n_{k}": "bigint" for k in PROVEN}, "base_sha256": "string",
                      "spans": "string"}, lambda: of_text)
