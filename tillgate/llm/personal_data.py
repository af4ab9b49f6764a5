"""Personal data in texts: anchors are found in one pass, and a small parser expands each to the span it belongs to.

An Aho-Corasick automaton finds at-signs, schemes, plus signs, digits and words
such as ``iban``.  The parser of an anchor then reads outwards from it, by one
character class at a time, and checks what it found by its length, its range or
its check digits.  No parser reads a stretch of text again for a later anchor
of its kind, so the time grows with the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of personal data, in the order of spans that start together.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
#: Words that announce an account number or a secret.
CUES = {
    "account": ("iban", "account", "konto", "cuenta", "compte"),
    "secret": ("token", "password", "passwd", "secret", "api_key", "api-key", "apikey"),
}
SPAN = "struct<kind: string, start: int, end: int>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
QUAD = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]*")
ACCOUNT = re.compile(r"(?: (?:number|no|nr)\b\.?)?[ :#=]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{1,4}){3,9}|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
USER_INFO = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
SECRET = re.compile(r"[\"']? ?[:=] ?[\"']?([A-Za-z0-9_+/.=-]{8,})")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def iban_end(value: str) -> int:
    """How much of ``value`` is an international account number with right check digits (none: 0).

    Words in capitals may follow the number, so it may end at any blank.
    """
    ends = [m.start() for m in re.finditer(" |$", value)]
    for end in reversed(ends):
        plain = value[:end].replace(" ", "")
        if 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


# Each parser takes the text, the anchor's start and end, and where the last match of its kind ended.  It returns the span, or None
# with the place up to which later anchors of its kind need no look.
Found = tuple[tuple[int, int] | None, int]


def parse_email(text: str, at: int, end: int, floor: int) -> Found:
    """Name characters to the left of an at-sign and a dotted domain to its right."""
    domain = DOMAIN.match(text, end)
    start = at
    while domain and start > floor and text[start - 1] in LOCAL:
        start -= 1
    return ((start, domain.end()), domain.end()) if start < at else (None, floor)


def parse_ip(text: str, at: int, end: int, floor: int) -> Found:
    """Four numbers up to 255, joined by dots."""
    quad = QUAD.match(text, at)
    if not quad:
        return None, DIGITS.match(text, at).end()
    fits = all(len(n) <= 3 and int(n) <= 255 for n in (part.lstrip("0") or "0" for part in quad.group().split(".")))
    return (quad.span() if fits else None), quad.end()


def parse_card(text: str, at: int, end: int, floor: int) -> Found:
    """All digits joined by single blanks or hyphens, with a right check digit."""
    run = SPACED_DIGITS.match(text, at)
    if not run:
        return None, end
    digits = run.group().replace(" ", "").replace("-", "")
    return (run.span() if 12 <= len(digits) <= 19 and passes_luhn(digits) else None), run.end()


def parse_phone(text: str, at: int, end: int, floor: int) -> Found:
    """A plus sign and 9 to 15 digits with the usual signs between them."""
    run = DIALLED.match(text, at)
    number = run.group().rstrip(" ().-") if run else ""
    fits = len(number) >= 4 and 9 <= sum(c.isdigit() for c in number) <= 15
    return ((at, at + len(number)) if fits else None), at + max(len(number), 1)


def parse_account(text: str, at: int, end: int, floor: int) -> Found:
    """The account number after a word that announces one: an IBAN with right check digits, or 6 to 17 digits."""
    value = ACCOUNT.match(text, end)
    if not value:
        return None, end
    start, stop = value.span(1)
    size = stop - start if value.group(1)[0].isdigit() else iban_end(value.group(1))
    return ((start, start + size) if size else None), end


def parse_login(text: str, at: int, end: int, floor: int) -> Found:
    """Name and password in an address such as ``ftp://name:password@host``."""
    login = USER_INFO.match(text, end)
    return (login.span() if login else None), end


def parse_secret(text: str, at: int, end: int, floor: int) -> Found:
    """The value assigned to a word such as ``token``, if it holds a letter and a digit."""
    value = SECRET.match(text, end)
    fits = value and re.search("[0-9]", value.group(1)) and re.search("[A-Za-z]", value.group(1))
    return (value.span(1) if fits else None), end


PARSERS: dict[str, Callable[[str, int, int, int], Found]] = {
    "email": parse_email, "ip": parse_ip, "card": parse_card, "phone": parse_phone,
    "account": parse_account, "login": parse_login, "secret": parse_secret,
}


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, each with its length and the kinds whose parsers it calls."""
    found = {"@": ("email",), "+": ("phone",), "://": ("login",)} | {d: ("ip", "card") for d in "0123456789"}
    for kind, words in CUES.items():
        found |= {form: (kind,) for word in words for form in (word, word.upper(), word.capitalize())}
    automaton = ahocorasick.Automaton()
    for anchor, kinds in found.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by start and then in the order of ``KINDS``.

    Positions count code points, and ends are exclusive.  Spans of one kind
    never overlap; those of different kinds may.
    """
    spans, floors = set(), dict.fromkeys(KINDS, 0)
    for last, (size, kinds) in automaton.iter(text):
        at = last + 1 - size
        for kind in kinds:
            if at < floors[kind]:
                continue
            span, floors[kind] = PARSERS[kind](text, at, last + 1, floors[kind])
            if span:
                spans.add((kind, *span))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row's whole text, as ``find_spans`` orders them.

    A null or empty text has no spans.  Repeated rows and null ids come back as
    they are, and an empty table gives none.  The rows are read and judged where
    they lie, without a shuffle.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, automaton)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(find, f"doc_id bigint, spans array<{SPAN}>")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
