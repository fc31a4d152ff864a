"""Quality rules on the letters and common words of a text.

A document of running text uses letters, capitals, digits and signs about as
often as other texts of its language do, and so it is with the most common
words.  Each document's histograms are compared with those of all other
documents of its language by the Jensen-Shannon distance (0: the same, 1:
nothing in common).  The common words of a language are counted over all its
documents.  All other words share one bin, so a text without common words
stands out too.

Every language of the table has references.  A text without a language goes
to the nearest of them.  The only document of a language has nothing to be
held against and passes both tests.

Short texts have rough histograms: letters are compared from a least length
on, and where the document or its reference has few words or characters the
limit is wider.
Counts that need no reference (symbols, repeated lines and phrases) are
columns of their own.  All of it is built from Spark SQL functions.

Null texts count as empty: no words, not kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import SEPARATORS, materialize

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_CHARS = 200
MAX_CHAR_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.28
STEADY_WORDS = 100
COMMON_WORDS = 20
SPACE = SEPARATORS.replace(" ", r"\x20")
CHAR_CLASSES = ("small", "other_letters", "digits", "stops", "signs")


def _without(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def common_words(docs: DataFrame, n: int = COMMON_WORDS) -> dict[str, list[str]]:
    """The ``n`` most frequent words of every language, in lower case, over all its documents.

    Each task passes on at most ``n`` words of a language, and the driver gets ``n`` rows per language.
    """
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(F.split(F.lower("text"), f"[{SPACE}]+")).alias("word"))
    counts = words.groupBy("lang", "word").count().where(F.col("word").rlike(r"^\p{L}+$"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found: dict[str, list[str]] = {}
    for row in counts.withColumn("nth", nth).where(F.col("nth") <= n).orderBy("lang", "nth").collect():
        found.setdefault(row.lang, []).append(row.word)
    # A language with fewer words is filled up with empty ones, which no text has.
    return {lang: words + [""] * (n - len(words)) for lang, words in found.items()}


def _word_bins(items: Column, n_words: Column, words: Column) -> Column:
    """How often each of ``words`` is among the items and, last, how many of all words are none of them."""
    times = F.transform(words, lambda word: F.size(items) - F.size(F.array_remove(items, word)))
    others = lambda counts: n_words - F.aggregate(counts, F.lit(0), lambda sum_, x: sum_ + x)
    return F.get(F.transform(F.array(times), lambda counts: F.concat(counts, F.array(others(counts)))), F.lit(0))


def _of_language(by_lang: Column) -> Column:
    """The entry of the document's language, or all where it has none."""
    return F.when(F.col("lang").isNull(), by_lang).otherwise(F.map_filter(by_lang, lambda lang, _: lang == F.col("lang")))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""
    n = F.size(words)
    window = F.transform(
        F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    ordered = F.sort_array(window)
    same = lambda x, ordered, i: x.hash == F.get(ordered, i).hash
    # Bound to a name by transform, so that the sorted windows are made once.
    again = F.transform(
        F.array(ordered),
        lambda seen: F.sort_array(
            F.transform(
                F.filter(seen, lambda x, i: F.coalesce(same(x, seen, i - 1), F.lit(False)) | F.coalesce(same(x, seen, i + 1), F.lit(False))),
                lambda x: x.at,
            )
        ),
    )
    covered = F.transform(
        again,
        lambda at: F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda sum_, x: F.struct((sum_.n + x + 3 - F.greatest(x, sum_.end)).alias("n"), (x + 3).alias("end")),
            lambda sum_: sum_.n,
        ),
    )
    return F.get(covered, F.lit(0)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every row of ``doc_id, text, lang``, stored: the basic ones and both histograms."""
    by_lang = common_words(docs)
    every_common = sorted({form for words in by_lang.values() for word in words for form in (word, word.capitalize(), word.upper())})
    lists = [F.array(*map(F.lit, part)) if isinstance(part, list) else F.lit(part) for entry in by_lang.items() for part in entry]
    lists = F.create_map(*lists) if lists else F.lit(None).cast("map<string, array<string>>")
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike(f"[^{SPACE}]")
    df = docs.select("doc_id", "lang", text.alias("text"))
    df = df.withColumn("words", F.filter(F.split("text", f"[{SPACE}]+"), lambda word: word != ""))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), has_word))
    # Strip one class after the other; what each step takes away is its count.
    df = df.withColumn("no_small", _without(F.col("text"), r"\p{Ll}"))
    df = df.withColumn("no_space", _without(F.col("no_small"), SPACE))
    df = df.withColumn("no_letters", _without(F.col("no_space"), r"\p{L}"))
    df = df.withColumn("no_digits", _without(F.col("no_letters"), r"\p{Nd}"))
    df = df.withColumn("signs", _without(F.col("no_digits"), r".,;:!?'\"()\-"))
    steps = ["text", "no_small", "no_space", "no_letters", "no_digits", "signs"]
    n = {name: F.length(name) for name in steps}
    took = [n[a] - n[b] for a, b in zip(steps, steps[1:], strict=False)]
    common = F.transform(F.filter("words", lambda word: word.isin(every_common)), F.lower)
    df = df.withColumn("common", common)
    return materialize(
        df.select(
            "doc_id",
            "lang",
            F.size("words").cast("long").alias("n_words"),
            (n["text"] - took[1]).cast("long").alias("word_chars"),
            (n["no_digits"] - F.length(_without(F.col("no_digits"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            F.array(took[0], *took[2:], n["signs"]).alias("chars"),
            F.transform_values(_of_language(lists), lambda _, words: _word_bins(F.col("common"), F.size("words"), words)).alias("common"),
        ),
        "text-measures",
    )


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda sum_, x: sum_ + x)


def divergence(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance between two histograms; null if one is empty."""
    half = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    both = lambda p, q: half(p, q) + half(q, p)
    parts = lambda n: F.zip_with(counts, reference, lambda x, y: both(x / n.own, y / n.other))
    distance = lambda n: F.when((n.own > 0) & (n.other > 0), F.sqrt(F.greatest(F.lit(0.0), _total(parts(n)) / 2)))
    # Bound to a name by transform, so that the totals are made once.
    totals = F.array(F.struct(_total(counts).alias("own"), _total(reference).alias("other")))
    return F.get(F.transform(totals, distance), F.lit(0))


def _nearest(references: Column, own: Callable[[Column], Column]) -> Column:
    """``distance`` and size ``n`` of the nearest reference; a labelled document's own counts are taken out of it."""

    def compare(entry: Column) -> Column:
        counts = own(entry.key)
        others = F.zip_with(entry.value, counts, lambda all_, x: F.when(F.col("lang").isNull(), all_).otherwise(all_ - x))
        return F.struct(divergence(counts, others).alias("distance"), _total(others).alias("n"))

    found = F.transform(F.map_entries(_of_language(references)), compare)
    return F.array_min(F.filter(found, lambda x: x.distance.isNotNull()))


def _strays(nearest: Column, n: Column, limit: float, steady: int) -> Column:
    """Whether a sample of ``n`` is further from its reference than ``limit``.

    How far samples stray from their source falls with the square root of their size.
    """
    size = F.least(n * nearest.n / (n + nearest.n), F.lit(steady))
    return F.coalesce(nearest.distance > limit * F.sqrt(steady / size), F.lit(False))


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``base_failed``, both distances and ``kept`` to the rows of ``measures``."""
    labelled = found.where("lang IS NOT NULL").withColumn("common", F.element_at("common", F.col("lang")))
    sums = lambda name, size: F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)).cast("double") for i in range(size)))
    # One row per language.
    rows = labelled.groupBy("lang").agg(sums("chars", len(CHAR_CLASSES)).alias("chars"), sums("common", COMMON_WORDS + 1).alias("common")).collect()

    def references(name: str) -> Column:
        parts = [part for row in rows for part in (F.lit(row.lang), F.array(*map(F.lit, row[name])))]
        return F.create_map(*parts) if parts else F.lit(None).cast("map<string, array<double>>")

    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    found = (
        found.withColumn("base_failed", failed)
        .withColumn("letters", _nearest(references("chars"), lambda _: F.col("chars")))
        .withColumn("words", _nearest(references("common"), lambda lang: F.element_at("common", lang)))
    )
    odd_chars = (F.col("word_chars") >= MIN_CHARS) & _strays(F.col("letters"), F.col("word_chars"), MAX_CHAR_DISTANCE, MIN_CHARS)
    odd_words = _strays(F.col("words"), F.col("n_words"), MAX_WORD_DISTANCE, STEADY_WORDS)
    return (
        found.withColumn("char_distance", F.col("letters.distance"))
        .withColumn("word_distance", F.col("words.distance"))
        .withColumn("kept", ~F.col("base_failed") & ~odd_chars & ~odd_words)
        .drop("letters", "words")
    )
