"""Patterned personal data against the plain patterns, on made-up strings."""

from __future__ import annotations

import re

import numpy as np

from tillflow.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d.isascii() and d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if _holds(kind, m[0])]


def test_spans_follow_the_plain_patterns():
    rng = np.random.default_rng(3)
    for alphabet in ("a1.@- ", "0125. ", "04 -", "+12 ().-", "a@.é٣1"):
        for length in (8, 20, 45):
            for _ in range(400):
                text = "".join(rng.choice(list(alphabet), length))
                assert pii.pattern_spans(text) == _plain(text), text


def test_numbers_of_any_length():
    zeros = "0" * 5000
    assert pii.pattern_spans(f"{zeros}1.2.3.{zeros}") == [("ip", 0, 10_006)]
    assert pii.pattern_spans("9" * 5000 + ".1.1.1") == []
