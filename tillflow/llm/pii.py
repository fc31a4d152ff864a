"""Personal data: patterns for what has a fixed form, a sequence model for the rest.

E-mail addresses, IP addresses, payment cards and phone numbers follow
patterns.  Names after a form of address, national id numbers and bank
accounts depend on the words around them; a linear-chain conditional random
field finds those from the shapes of a word and its neighbours.  It is
trained on the small table below, anew in every session (about a second).

Where a word cannot be part of an entity whatever its neighbours are, the
chain is cut.  That leaves short stretches, which are decoded together with
the Viterbi algorithm in numpy.

Positions count code points, ends are exclusive.  Null and empty texts have
no spans.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("name", "national_id", "bank_account")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_FIRST_DIGIT = "[0-9](?<![0-9][0-9])"  # so that a long number is tried once, not from each digit
_IP = re.compile(_FIRST_DIGIT + r"[0-9]*+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

# Invented sentences; [kind text] marks an entity.
LABELLED = """
please ask Mr. [name John Keller] about the order
then Mrs. [name Anna Maria Schmidt] signed the form
I met Dr. [name Weber] at the station yesterday
The letter from Ms. [name Laura Chen] came late
Mr [name Peter Novak] and Mrs [name Ida Novak] moved away
we thank Prof. [name Elena Rossi] for the talk
Herr [name Thomas Braun] wohnt in der Stadt
gestern rief Frau [name Petra Vogel] wieder an
le dossier de Mme [name Claire Dubois] est complet
Madame [name Moreau] arrive demain avec Monsieur [name Paul Petit]
la carta de Sra. [name Carmen Ortega] fue enviada
ayer Sr. [name Luis Romero] compro una casa
his ssn [national_id 219-09-9999] was on the page
SSN: [national_id 078-05-1120] belongs to the file
the number [national_id 457-55-5462] is private
my social security number is [national_id 123-45-6789] thanks
pay to [bank_account DE89370400440532013000] before Friday
IBAN [bank_account GB29NWBK60161331926819] was closed
account [bank_account FR1420041010050500013M02606] is hers
send it to IBAN: [bank_account ES9121000418450200051332] today
write to Dr. [name Susan Hill], who knows
it was Mr. [name Tom Baker]. Then they left
the ssn is [national_id 314-22-8876]. Keep it safe
ssn [national_id 602-11-4473], born here
the account is [bank_account NL20INGB0001234567]. Thanks
to [bank_account BE68539007547034], please
The Weather was Good and The Road was Long
In March the Company opened a New Office in Berlin
Anna and Peter went home. Then They slept
THE END OF THE STORY!! IS NOT NEAR!!
Table | Value | Other | Name | Total
the price rose 12-15 percent in 2021-2022 and 3.5 later
call 555-1234 or see page 10-12 of part 7
Section 4.2.1 covers 1,000 items on 2021-03-15 and 15/03/2021
Order 123456789 was shipped on 01-02-2023 with code AB12
Licensed under the Apache License, Version 2.0.
model X1000 and part AB123456 cost 99 each
mr and mrs are short words. Dr is one too
Word*** with$$$ signs### and%%% more&&& here
Ist das so. Der Mann und Die Frau gehen
Le Petit Chat est La. Il Dort
over. Over Over Over Over Over Over Over Over Over Over Over Over
Rain Rain Rain Rain Rain Rain Rain Rain Rain Rain Rain Rain Rain
they said. Of Of Of Of Of Of Of Of Of Of Of Of
for 10.20.30.40 and 192.168.1.20 see 172.16.254.13 or 64.1.2.33 then
the host 8.8.4.4 is up. Near 201.45.3.99 and 97.51.17.173 was down
""".strip().splitlines()

FORMS_OF_ADDRESS = "mr mrs ms dr prof herr frau mme madame monsieur sr sra señor señora".split()
_TRIM_LEFT, _TRIM_RIGHT = "([{\"'<", ".,;:!?)]}\"'>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that follow a pattern, by kind and start.

    Per kind, matches are the leftmost that do not overlap; those that fail
    the kind's check are dropped whole.
    """
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            last = found.end()
            spans.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        # Leading zeros go first: a part can have any number of them.
        if all(len(part) < 4 and int(part or 0) < 256 for part in (part.lstrip("0") for part in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Per code point: 0 between words, 1 lower case and other letters, 2 upper case, 3 digit, 4 anything else."""
    table = np.full(0x110000, 4, np.uint8)
    for code in (*range(0xD800), *range(0xE000, 0x30000)):
        char = chr(code)
        if char.isalpha():
            table[code] = 2 if char.isupper() else 1
    table[48:58] = 3
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


SHAPES = 5 * 11 * 3 * 2 * 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(codes: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each word's ASCII letters in lower case; other characters do not count."""
    place = (np.arange(len(codes)) - np.repeat(starts, length)).astype(np.uint64)
    letter = codes | 32
    keep = ((letter >= 97) & (letter <= 122)) | (codes > 127)
    mixed = (letter.astype(np.uint64) | place << np.uint64(21)) * _MIX
    return np.add.reduceat(np.where(keep, (mixed ^ mixed >> np.uint64(32)) * _MIX, np.uint64(0)), starts)


def _plain_hash(word: str) -> int:
    codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    return int(_word_hash(codes, np.array([0]), np.array([len(codes)]))[0])


def word_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each word the indices of its features.

    The features are the shape of the word, of the one before and of the one
    after, and whether the word, the one before or the one before that is a
    form of address.  A shape tells the kind of the first character, the
    number of digits, capitals and hyphens (or else whether there are more than two
    other signs), and whether there are small letters.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _classes()[codes]
    inside = np.r_[False, kind > 0, False]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return starts, ends, np.zeros((0, 6), np.int64)
    letters = kind > 0
    kind, codes, length = kind[letters], codes[letters], ends - starts
    own = np.cumsum(length) - length
    lower, upper, digits = (np.add.reduceat(kind == which, own, dtype=np.int64) for which in (1, 2, 3))
    hyphens, signs = np.add.reduceat((codes == 45).astype(np.int64), own), length - lower - upper - digits
    signs = np.where(hyphens > 0, np.minimum(hyphens, 2), 3 * (signs > 2))
    shape = (((kind[own].astype(np.int64) * 11 + np.minimum(digits, 10)) * 3 + np.minimum(upper, 2)) * 2 + (lower > 0)) * 4 + signs
    cue = np.zeros(len(starts), np.int64)
    short = np.flatnonzero((length <= 9) & (lower > 0) & (digits == 0))
    if len(short):
        at = np.repeat(own[short], length[short]) + np.arange(length[short].sum()) - np.repeat(
            np.cumsum(length[short]) - length[short], length[short]
        )
        first = np.cumsum(length[short]) - length[short]
        cue[short] = np.isin(_word_hash(codes[at], first, length[short]), _cues())
    edge = np.zeros(2, np.int64)
    around = np.concatenate([edge[:1], shape, edge[:1]])
    before = np.concatenate([edge, cue])
    base = 3 * SHAPES
    return starts, ends, np.stack(
        [shape, SHAPES + around[:-2], 2 * SHAPES + around[2:], base + cue, base + 2 + before[1:-1], base + 4 + before[:-2]], 1
    )


@lru_cache(maxsize=1)
def _cues() -> np.ndarray:
    return np.array([_plain_hash(word) for word in FORMS_OF_ADDRESS], np.uint64)


N_FEATURES = 3 * SHAPES + 6


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def train(labelled: list[str], steps: int = 120, rate: float = 0.3, penalty: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition scores of the random field, by gradient ascent.

    Label 0 is no entity; a text is taken to lie between two such words.
    """
    sentences = []
    for line in labelled:
        plain, marks = "", []
        for part in re.split(r"(\[\w+ [^\]]*\])", line):
            kind, _, inner = part[1:-1].partition(" ") if part.startswith("[") else ("", "", part)
            marks.append((len(plain), 1 + MODEL_KINDS.index(kind) if kind else 0))
            plain += inner
        starts, _, found = word_features(plain)
        at = np.searchsorted([start for start, _ in marks], starts, side="right") - 1
        sentences.append((found, np.array([label for _, label in marks])[at]))
    n = 1 + len(MODEL_KINDS)
    weights, moves = np.zeros((N_FEATURES, n)), np.zeros((n, n))
    square = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        slope, turn = -penalty * weights, -penalty * moves
        for found, label in sentences:
            score = weights[found].sum(1)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0] + moves[0]
            for t in range(1, len(score)):
                ahead[t] = score[t] + _log_sum(ahead[t - 1][:, None] + moves, 0)
            back[-1] = moves[:, 0]
            for t in range(len(score) - 2, -1, -1):
                back[t] = _log_sum(moves + score[t + 1] + back[t + 1], 1)
            total = _log_sum(ahead[-1] + back[-1], 0)
            error = np.eye(n)[label] - np.exp(ahead + back - total)
            np.add.at(slope, found, np.repeat(error[:, None], found.shape[1], 1))
            pair = np.exp(ahead[:-1, :, None] + moves + (score + back)[1:, None] - total)
            np.add.at(turn, (np.r_[0, label], np.r_[label, 0]), 1)
            turn -= pair.sum(0)
            turn[0] -= np.exp(ahead[0] + back[0] - total)
            turn[:, 0] -= np.exp(ahead[-1] + back[-1] - total)
        for value, gradient, seen in ((weights, slope, square[0]), (moves, turn, square[1])):
            seen += gradient**2
            value += rate * gradient / np.sqrt(seen)
    return weights, moves


def viterbi(score: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of all words; ``score`` has a row per word and a column per label."""
    labels = np.zeros(len(score), np.int64)
    # The most that label k can gain over label 0 from its neighbours, whatever they are.
    gain = (moves - moves[:, :1]).max(0) + (moves - moves[0]).max(1)
    open_ = (score[:, 1:] + gain[1:] >= score[:, :1]).any(1)
    edges = np.flatnonzero(np.diff(np.r_[0, open_, 0]))
    starts, length = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return labels
    order = np.argsort(-length, kind="stable")
    starts, length = starts[order], length[order]
    longer = np.searchsorted(-length, -np.arange(length[0] + 1))  # how many stretches have a word t
    best, last, back = moves[0] + score[starts], np.zeros(len(starts), np.int64), []
    for t in range(1, length[0] + 1):
        on = longer[t]
        last[on : len(best)] = (best[on:] + moves[:, 0]).argmax(1)
        step = best[:on, :, None] + moves
        back.append(step.argmax(1))
        best = step.max(1) + score[np.minimum(starts[:on] + t, len(score) - 1)]
    for t in range(length[0] - 1, -1, -1):
        here = longer[t]
        labels[starts[:here] + t] = last[:here]
        if t:
            last[:here] = back[t - 1][np.arange(here), last[:here]]
    return labels


def model_spans(text: str, weights: np.ndarray, moves: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans found by the random field, by kind and start."""
    starts, ends, found = word_features(text)
    if not len(starts):
        return []
    labels = viterbi(sum(weights[column] for column in found.T), moves)
    change = np.r_[True, labels[1:] != labels[:-1], True]
    spans = []
    for first in np.flatnonzero(change[:-1] & (labels > 0)):
        last = first + int(np.argmax(change[first + 1 :]))
        start, end = int(starts[first]), int(ends[last])
        while start < end and text[start] in _TRIM_LEFT:
            start += 1
        while start < end and text[end - 1] in _TRIM_RIGHT:
            end -= 1
        if start < end:
            spans.append((MODEL_KINDS[labels[first] - 1], start, end))
    return sorted(spans, key=lambda span: (MODEL_KINDS.index(span[0]), span[1]))


def find_spans(text: str, weights: np.ndarray, moves: np.ndarray) -> list[dict]:
    """Spans of both sorts, those with a pattern first."""
    spans = pattern_spans(text) + model_spans(text, weights, moves)
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def personal_data(text: Column, labelled: list[str] = LABELLED) -> Column:
    """All spans of personal data in a text column: array<struct<kind, start, end>>.

    Ordered by kind, patterns first, then by start.
    """
    weights, moves = train(labelled)

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = [find_spans(value.as_py() or "", weights, moves) for value in texts]
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.list_(kinds))

    return find(text)


def redact(text: str, spans: list[dict]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= last:
            parts += [text[last : span["start"]], f"[{span['kind'].upper()}]"]
        last = max(last, span["end"])
    return "".join([*parts, text[last:]])


def redacted(text: Column, labelled: list[str] = LABELLED) -> Column:
    """A text column with its personal data replaced by the kind in brackets; null stays null."""
    weights, moves = train(labelled)

    @arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            plain = value.as_py()
            out.append(redact(plain, find_spans(plain, weights, moves)) if plain else plain)
        return pa.array(out, pa.string())

    return replace(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
