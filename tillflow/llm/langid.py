"""Language identification in two steps: the family, then the language.

A linear classifier tells language families apart.  Within a family, where
languages share words and endings, every pair of languages has its own
linear support vector machine, and the language that wins most of its
pairs is the answer.  All of them look at hashed letter pairs and triples
of the whole text.

Fitting learns every label.  It takes about ``per_language`` different
labelled texts of each language, and fewer where there are so many languages
that this would be over ``MAX_SAMPLE`` in all, picked by a hash of the text.
Their feature rows go to the driver (16 KB each); everything else stays on
executors.

Texts that are null or have no letter are ``und`` with score 0.  Rows with
a null label are never learned from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNDETERMINED = "und"
FEATURES = 4096
PER_LANGUAGE = 600
MAX_SAMPLE = 20_000
STEEPNESS = 6.0

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayic": "id ms",
}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, 0 for what is not a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in (*range(0xD800), *range(0xE000, 0x30000)):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def features(texts: list[str | None]) -> np.ndarray:
    """One row per text: square roots of the shares of hashed letter pairs and triples.

    Rows have length 1, or 0 where a text has no letter.
    """
    codes = [np.frombuffer((text or "").encode("utf-32-le"), np.uint32) for text in texts]
    rows = np.zeros((len(texts), FEATURES), np.float32)
    gap = np.zeros(2, np.uint32)
    for row, code in enumerate(codes):
        x = np.concatenate([gap, _letters()[code], gap])
        if not x.any():
            continue
        pair = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA77)
        triple = pair[:-1] * np.uint32(0xC2B2AE3D) + x[2:] * np.uint32(0x27D4EB2F)
        pair, triple = pair[(x[:-1] | x[1:]) > 0], triple[x[1:-1] > 0]
        counts = np.bincount(pair >> np.uint32(20), minlength=FEATURES)
        counts += np.bincount(triple >> np.uint32(20), minlength=FEATURES)
        rows[row] = np.sqrt(counts / counts.sum())
    return rows


def linear_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Both sides weigh the same, however many rows they have.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead)) * y * share
        new = ahead - (penalty * ahead - 2 * (short @ x)) / (penalty + 4)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """The fitted classifiers; weight matrices hold a column per classifier."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: list[tuple[str, str]]
    pair_weights: np.ndarray

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and the score of each text."""
        if not self.families:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        x = features(texts)
        margin = x @ self.family_weights[:-1] + self.family_weights[-1]
        duel = x @ self.pair_weights[:-1] + self.pair_weights[-1]
        best = margin.argmax(1)
        ranked = np.sort(margin, 1)
        lead = ranked[:, -1] - ranked[:, -2] if len(self.families) > 1 else np.full(len(x), np.inf)
        languages, scores = [], np.zeros(len(x))
        for row, family in enumerate(best):
            members = self.families[family]
            if not x[row].any():
                languages.append(UNDETERMINED)
                continue
            won = {language: [0, 0.0, np.inf] for language in members}
            for (a, b), m in zip(self.pairs, duel[row], strict=True):
                if a in won and b in won:
                    for language, own in ((a, m), (b, -m)):
                        won[language] = [won[language][0] + (own > 0), won[language][1] + own, min(won[language][2], own)]
            language = max(members, key=lambda name: won[name][:2])
            sure = max(0.0, min(lead[row], won[language][2]))
            languages.append(language)
            scores[row] = 1 / (1 + np.exp(-STEEPNESS * sure))
        return languages, scores

    def predict(self, text: Column) -> Column:
        """struct<lang, score> for a text column."""

        @arrow_udf("struct<lang: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            languages, scores = [], [np.zeros(0)]
            for at in range(0, len(texts), 500):
                found, sure = self.decide(texts[at : at + 500].to_pylist())
                languages += found
                scores.append(sure)
            return pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], names=["lang", "score"]
            )

        return predict(text)


def sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of every language (``lang, text``), or all if it has fewer.

    A text is taken if its hash lies below its language's threshold, so no task has to gather a language.
    The thresholds leave room for chance: a language with any text is never left out.
    """
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()  # a row per label
    wanted = per_language + 3 * per_language**0.5 + 9
    shares = [part for row in counts for part in (F.lit(row.lang), F.lit(min(1.0, wanted / max(1, row.n))))]
    share = F.element_at(F.create_map(*shares), F.col("lang")) if shares else F.lit(0.0)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(place < share).dropDuplicates(["lang", "text"]).select("lang", "text")


def fit(labelled: DataFrame, families: dict[str, str] = FAMILIES, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text, lang`` of labelled documents."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    languages = labelled.select("lang").distinct().count()
    per_language = min(per_language, max(1, MAX_SAMPLE // max(1, languages)))

    @arrow_udf("binary")
    def row_of(texts: pa.Array) -> pa.Array:
        return pa.array([features([text.as_py()])[0].tobytes() for text in texts], pa.binary())

    found = sample(labelled, per_language).select("lang", row_of("text").alias("row")).toArrow()
    lang = np.array(found["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(found["row"].to_pylist()), np.float32).reshape(-1, FEATURES)

    family_of = {code: name for name, codes in families.items() for code in codes.split()}
    groups: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        groups.setdefault(family_of.get(code, f"only {code}"), []).append(code)
    members = list(groups.values())
    columns = lambda found: np.stack(found, 1) if found else np.zeros((FEATURES + 1, 0), np.float32)
    pairs = [pair for group in members for pair in combinations(group, 2)]
    duels = []
    for pair in pairs:
        both = np.isin(lang, pair)
        duels.append(linear_svm(x[both], lang[both] == pair[0]))
    return LanguageModel(members, columns([linear_svm(x, np.isin(lang, group)) for group in members]), pairs, columns(duels))
