"""Personal data by anchors, against plain regular expressions.  All names, numbers and secrets are made up for the tests."""

from __future__ import annotations

import random
import re

from tillgate.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    """All valid matches of the four patterns in the whole text."""
    found = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def values(text: str, kind: str) -> list[str]:
    return [text[s:e] for k, s, e in personal_data.find_spans(text, personal_data.anchors()) if k == kind]


def test_base_kinds_equal_their_patterns():
    rnd, automaton = random.Random(3), personal_data.anchors()
    pieces = ["4111 1111 1111 1111", "4111-1111", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "0255.1.1.01", "a.b@c.de", "@x.y", "_d@e.f", "+49 (30) 123-4567",
              "+1", "++", "é", "٣", " ", "  ", "-", ".", ",", "\n", "x", "@", "7", "00", "+", "(", "𝒳"]
    for _ in range(20_000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 12)))
        found = [s for s in personal_data.find_spans(text, automaton) if s[0] in PATTERNS]
        assert found == by_patterns(text), text


def test_anchored_kinds():
    assert values("IBAN: DE89 3704 0044 0532 0130 00 AND MORE", "account") == ["DE89 3704 0044 0532 0130 00"]
    assert values("iban DE88 3704 0044 0532 0130 00", "account") == []
    assert values("Account number: 1234-567890, accounting 12", "account") == ["1234-567890"]
    assert values("see ftp://anna:geheim1@host.example/x and http://host:80/a@b", "login") == ["anna:geheim1"]
    assert values('token = "5f2a9c0d11" tokens: abcdefghij', "secret") == ["5f2a9c0d11"]


def test_long_runs_take_linear_time():
    automaton = personal_data.anchors()
    for unit in ("7", "1.", "@", "a@", "+1 ", "://a:", "iban ", "token ", "+", "a", "1 "):
        text = unit * (400_000 // len(unit))
        found = [s for s in personal_data.find_spans(text, automaton) if s[0] in PATTERNS]
        assert len(found) <= len(text) / 8 + 1


def test_rows_keep_their_ids(spark):
    schema = "doc_id bigint, text string, spans string, kind string"
    rows = [(1, "a@b.cd", "s", "k"), (1, "a@b.cd", "s", "k"), (None, "+49 30 1234567", "s", "k"), (2, None, None, None), (3, "", "", "")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, schema))
    got = found.select("doc_id", personal_data.as_text(found["spans"]).alias("spans")).collect()
    assert sorted((r.doc_id or 0, r.spans) for r in got) == [(0, "phone:0:14"), (1, "email:0:6"), (1, "email:0:6"), (2, ""), (3, "")]
    assert personal_data.find_personal_data(spark.createDataFrame([], schema)).count() == 0
