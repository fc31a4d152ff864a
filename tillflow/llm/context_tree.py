"""How probable texts are under a context-tree mixture of byte models.

Every byte is eight yes-or-no decisions, and every decision is predicted from
the last 0, 1, 2, 3 and 4 bytes at once.  For each of these contexts a
Krichevsky-Trofimov estimate follows from the decisions seen there in the
training texts.  Context-tree weighting mixes the five estimates: a context
counts for as much as it predicted the training texts better than its longer
contexts did together.  The negative logarithm of a text's probability is its
code length, so ``code_length`` gives bits per byte.

Statistics cover every training text.  Distinct five-byte strings and words
are counted per part of the corpus (about ``PART_BYTES`` of text) and then
over all parts; each part gets back the figures of its own strings only, so
no task ever holds the whole model.  A subtree of contexts that share their
last two bytes stays together; it has at most 2 ** 24 strings, however large
the corpus.  What lies above these subtrees has at most 65,535 nodes.

Upper-case ASCII letters count as lower-case.  Null texts count as empty;
an empty text still has an end, whose probability is its score.  Texts are
scored row by row, so repeated rows and ids are fine.  Without any training
text every decision has probability one half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillflow.llm.tables import materialize, text_chunks, text_or_empty

DEPTH = 4
PART_BYTES = 8 << 20
GROUP_STRINGS = 250_000
# This byte is in no UTF-8 text; it stands before each text and ends it.
EDGE = b"\xff"
_END_WORD = ""
_TABLED = 1 << 16


def _log_halves(n: np.ndarray) -> np.ndarray:
    """The logarithm of 1/2 * 3/2 * ... * (n - 1/2)."""
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_TABLED) + 0.5))])
    x = np.maximum(n, 1.0) + 0.5
    # Stirling's series for the gamma function; the constant is the logarithm of gamma(1/2).
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 0.5 * np.log(np.pi)
    return np.where(n <= _TABLED, small[np.minimum(n, _TABLED).astype(np.int64)], large)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, _TABLED + 1)))])
    x = np.maximum(n, 1.0) + 1
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    return np.where(n <= _TABLED, small[np.minimum(n, _TABLED).astype(np.int64)], large)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a run of decisions."""
    return _log_halves(zeros) + _log_halves(ones) - _log_factorial(zeros + ones)


class Level:
    """The nodes of one depth: a context and the bits already known of the next byte."""

    def __init__(self, nodes: np.ndarray, n: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.nodes, self.n, self.ones, self.below = nodes, n, ones, below
        own = log_estimate(n - ones, ones)
        self.one = (ones + 0.5) / (n + 1)
        self.trust = np.ones(len(nodes)) if below is None else 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
        self.log_weighted = own if below is None else np.logaddexp(own, below) - np.log(2)

    def mixed(self, asked: np.ndarray, bit: np.ndarray, deeper: np.ndarray | float) -> np.ndarray:
        """Probability of each ``bit`` at the nodes ``asked``, given that of the longer contexts."""
        at = np.searchsorted(self.nodes, asked)
        own = np.where(bit, self.one[at], 1 - self.one[at])
        return self.trust[at] * own + (1 - self.trust[at]) * deeper


def _decisions(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit of the last byte: the bits before it, with a leading one, and the bit itself."""
    last = strings & 255
    known = np.stack([(1 << i) | (last >> (8 - i)) for i in range(8)])
    return known, np.stack([(last >> (7 - i)) & 1 for i in range(8)])


def _nodes(strings: np.ndarray, known: np.ndarray, depth: int) -> np.ndarray:
    return (((strings >> 8) & ((1 << (8 * depth)) - 1)) << 8) | known


def _parents(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same decision after one byte less of context; ``depth`` is the parents'."""
    return nodes & ((1 << (8 * depth + 8)) - 1)


def _above(level: Level, depth: int) -> Level:
    """The nodes at ``depth`` from all of their children."""
    nodes, own = np.unique(_parents(level.nodes, depth), return_inverse=True)
    add = lambda values: np.bincount(own, weights=values, minlength=len(nodes))
    return Level(nodes, add(level.n), add(level.ones), add(level.log_weighted))


def subtrees(strings: np.ndarray, counts: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """The nodes with two bytes of context, and each decision with its probability there.

    ``strings`` are distinct five-byte strings as numbers; every string with
    the same third and fourth byte as one of them must be among them.
    """
    known, bit = _decisions(strings)
    at = _nodes(strings, known, DEPTH)
    nodes, own = np.unique(at, return_inverse=True)
    own = own.reshape(-1)
    weight = np.broadcast_to(counts, bit.shape).reshape(-1).astype(float)
    n = np.bincount(own, weights=weight, minlength=len(nodes))
    level = Level(nodes, n, np.bincount(own, weights=weight * bit.reshape(-1), minlength=len(nodes)), None)
    chance = level.mixed(at, bit, 0.0)
    for depth in range(DEPTH - 1, 1, -1):
        level = _above(level, depth)
        chance = level.mixed(_nodes(strings, known, depth), bit, chance)
    return level, bit, chance


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of the texts with the four bytes before it, and where each text starts."""
    data = np.frombuffer(b"".join(EDGE * DEPTH + text + EDGE for text in texts), np.uint8)
    strings = np.zeros(max(0, len(data) - DEPTH), np.int64)
    for i in range(DEPTH + 1):
        strings = (strings << 8) | data[i : len(strings) + i]
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    ends = np.cumsum(lengths)
    # The windows that reach from one text into the next are left out.
    inside = np.ones(len(strings), bool)
    for i in range(DEPTH):
        inside[(ends + DEPTH * np.arange(len(texts)) + i)[:-1]] = False
    return strings[inside], ends - lengths


def _lower(texts: pa.Array) -> list[bytes]:
    return [text.lower() for text in texts.cast("binary").to_pylist()]


def _in_parts(docs: DataFrame, trains: Column) -> DataFrame:
    """The texts with the number of the part they are in."""
    docs = docs.select("doc_id", F.coalesce(trains, F.lit(True)).alias("trains"), text_or_empty().alias("text"))
    schema = StructType([StructField("part", LongType()), *docs.schema.fields])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for part, chunk in enumerate(text_chunks(batches, "text", PART_BYTES), part):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(chunk), part)), *chunk.columns], names=["part", *chunk.schema.names]
            )

    return materialize(docs.mapInArrow(number, schema), "texts_in_parts")


def _found_in_parts(parts: DataFrame) -> DataFrame:
    """The distinct words and five-byte strings of each part and how often training texts have them."""

    def count(part: pa.Table) -> pa.Table:
        texts, trains = _lower(part["text"].combine_chunks()), part["trains"].to_pylist()
        own = [text for text, teaches in zip(texts, trains, strict=True) if teaches]
        rest = [text for text, teaches in zip(texts, trains, strict=True) if not teaches]
        strings, string_counts = np.unique(_strings(own)[0], return_counts=True)
        unseen = np.setdiff1d(_strings(rest)[0], strings)
        strings, string_counts = np.append(strings, unseen), np.append(string_counts, np.zeros(len(unseen), np.int64))
        words = Counter({_END_WORD.encode(): len(own)})
        for text in own:
            words.update(text.split())
        for text in rest:
            words.update(dict.fromkeys(text.split(), 0))
        n = len(strings) + len(words)
        return pa.table({
            "part": np.full(n, part["part"][0].as_py()),
            "string": pa.array(np.append(strings, np.zeros(len(words), np.int64)), mask=np.arange(n) >= len(strings)),
            "word": pa.concat_arrays([pa.nulls(len(strings), "string"), pa.array(words, "binary").cast("string")]),
            "times": np.append(string_counts, np.fromiter(words.values(), np.int64, len(words))),
        })

    found = parts.groupBy("part").applyInArrow(count, "part long, string long, word string, times long")
    return materialize(found, "found_in_parts")


def _string_scores(found: DataFrame) -> DataFrame:
    """``string, value``: log10 of the probability of each string's last byte after the others."""
    totals = found.where("string IS NOT NULL").groupBy("string").agg(F.sum("times").alias("times"))
    totals = materialize(totals, "string_counts")
    groups = 1 + totals.count() // GROUP_STRINGS
    last_two = F.shiftright("string", 8).bitwiseAND(0xFFFF)
    grouped = totals.groupBy(F.pmod(F.hash(last_two), F.lit(groups)))

    def tops(group: pa.Table) -> pa.Table:
        level, _, _ = subtrees(group["string"].to_numpy(), group["times"].to_numpy())
        level = _above(level, 1)
        return pa.table({"node": level.nodes, "n": level.n, "ones": level.ones, "below": level.below})

    schema = "node long, n double, ones double, below double"
    # At most 255 decisions after each of 256 bytes.
    top = grouped.applyInArrow(tops, schema).groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n", "ones", "below")))
    top = top.orderBy("node").toPandas()
    one_byte = Level(top.node.to_numpy(), top.n.to_numpy(), top.ones.to_numpy(), top.below.to_numpy())
    no_byte = _above(one_byte, 0)

    def score(group: pa.Table) -> pa.Table:
        strings = group["string"].to_numpy()
        known, _ = _decisions(strings)
        _, bit, chance = subtrees(strings, group["times"].to_numpy())
        chance = one_byte.mixed(_nodes(strings, known, 1), bit, chance)
        chance = no_byte.mixed(_nodes(strings, known, 0), bit, chance)
        return pa.table({"string": strings, "value": np.log10(chance).sum(0)})

    return grouped.applyInArrow(score, "string long, value double")


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Score every row of ``docs`` by what the rows where ``trains`` holds teach.

    Returns ``doc_id, trains, n_bytes, n_tokens, n_known, train_tokens,
    word_score, score``.  ``score`` is the mixture's log10 probability of the
    text with its end.  The token figures are those of a model that knows
    single words only (with one added to each count): words and one end per
    text are tokens, and those of training texts are known.
    """
    parts = _in_parts(docs, trains)
    found = _found_in_parts(parts)
    everywhere = Window.partitionBy("word")
    words = found.where("word IS NOT NULL").select(
        "part", "word", F.sum("times").over(everywhere).cast("double").alias("value"),
        (F.col("part") == F.min("part").over(everywhere)).alias("first"),
    )
    words = materialize(words, "word_counts")
    total = words.where("first").agg(F.sum("value").alias("n"), F.count_if(F.col("value") > 0).alias("distinct")).first()
    tokens, kinds = int(total.n or 0), total.distinct
    strings = found.where("string IS NOT NULL").join(_string_scores(found), "string")
    figures = words.select("part", F.lit(None).cast("long").alias("string"), "word", "value").union(
        strings.select("part", "string", "word", "value")
    )

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        texts = _lower(part["text"].combine_chunks())
        of_words = known.filter(known["word"].is_valid())
        counts = dict(zip(of_words["word"].cast("binary").to_pylist(), of_words["value"].to_pylist(), strict=True))
        of_strings = known.filter(known["string"].is_valid())
        strings, starts = _strings(texts)
        at = pc.index_in(pa.array(strings), of_strings["string"].combine_chunks()).to_numpy()
        value = of_strings["value"].to_numpy()[at]
        seen = [np.fromiter(map(counts.__getitem__, [*text.split(), _END_WORD.encode()]), float) for text in texts]
        return pa.table({
            "doc_id": part["doc_id"],
            "trains": part["trains"],
            "n_bytes": [len(text) for text in texts],
            "n_tokens": [len(c) for c in seen],
            "n_known": [np.count_nonzero(c) for c in seen],
            "train_tokens": np.full(len(texts), tokens),
            "word_score": [np.log10((c + 1) / (tokens + kinds + 1)).sum() for c in seen],
            "score": np.add.reduceat(value, starts),
        })

    schema = StructType([parts.schema["doc_id"], StructField("trains", BooleanType())])
    for name in ("n_bytes", "n_tokens", "n_known", "train_tokens"):
        schema.add(name, "long")
    schema.add("word_score", "double").add("score", "double")
    return parts.groupBy("part").cogroup(figures.groupBy("part")).applyInArrow(score, schema)


def code_length(scored: DataFrame) -> Column:
    """Bits per byte of the text, its end included."""
    return -scored["score"] / F.log10(F.lit(2.0)) / (scored["n_bytes"] + 1)
