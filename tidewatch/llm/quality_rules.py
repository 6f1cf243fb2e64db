"""Rules that tell running text from junk, with column expressions only.

Base rules count words, marks, repeated lines and repeated phrases. Texts that pass them are
compared with references of their kind: how often each class of characters and each common
word of a language occurs in the corpus. The Jensen-Shannon distance to the closest
language's reference must stay small; texts too short for a stable histogram are exempt.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stored

SPACE = r"\x20\x09-\x0D"
LEAST_WORDS = 50
#: Histograms of shorter texts vary too much: characters and common words needed for a verdict.
LEAST_CHARS, LEAST_COMMON = 400, 40
MAX_CHARACTER_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.6

#: The most common words of each language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "das", "nicht", "von", "mit", "ist", "ein", "auf"),
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "por", "con"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
}

#: Classes of the characters that are neither white space nor lower-case or non-ASCII letters,
#: which form two more classes.
CHARACTER_CLASSES = ("[A-Z]+", "[0-9]+", "[.,;:'\"()?-]+", "[!#$%&*+/<=>@\\[\\\\\\]^_`{|}~]+")
SYMBOLS = "[#*$%&|<>]+"


def _count(text: str, pattern: str) -> Column:
    """How many characters of the column ``text`` match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space, as an array."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in a 3-word window found at least twice in the array ``words``.

    Every window becomes one number, hash bits above and its position below. In sorted order
    equal windows are neighbours; comparing the full hashes rules out chance. The repeated
    windows' positions in order tell how many words they cover together.
    """
    low = (1 << 24) - 1

    def later(array: str, by: int) -> Column:
        return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))

    def full(code: Column) -> Column:
        return F.get("windows", code.bitwiseAND(low).cast("int"))

    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    pairs = F.zip_with(later("hashes", 1), later("hashes", 2), lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("windows", F.slice(F.zip_with("hashes", pairs, lambda a, b: F.xxhash64(a, b)), 1,
                                              F.greatest(F.size("words") - 2, F.lit(0))))
    rows = rows.withColumn("codes", F.sort_array(F.transform(
        "windows", lambda h, i: h.bitwiseAND(~low).bitwiseOR(i))))
    neighbours = F.filter(F.zip_with("codes", later("codes", 1), lambda a, b: F.when(
        a.bitwiseXOR(b) <= low, F.when(a.bitwiseXOR(b) >= 0, F.array(a, b)))), lambda x: x.isNotNull())
    rows = rows.withColumn("repeated", F.sort_array(F.array_distinct(F.transform(F.flatten(F.filter(
        neighbours, lambda x: full(x[0]) == full(x[1]))), lambda x: x.bitwiseAND(low)))))
    covered = F.transform("repeated", lambda x, i: F.least(F.coalesce(F.get("repeated", i + 1) - x, F.lit(3)), F.lit(3)))
    return rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop(
        "hashes", "windows", "codes", "repeated")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, the base counts and the histograms of every text; null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", words_of(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    common = F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(known)), "  "), F.lit(" "))
    rows = with_repeated_words(rows.withColumn("letters", F.array_join("words", ""))).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), lines.alias("lines"), "n_repeat_words",
        F.length("letters").cast("long").alias("word_chars"), F.length("text").alias("n_chars"),
        F.regexp_replace("letters", "[a-z\\x{80}-\\x{10FFFF}]+", "").alias("marks"), common.alias("common"))
    spaces = (F.col("n_chars") - F.col("word_chars")).cast("int")
    rows = rows.withColumn("classes", F.array(spaces, *[_count("marks", p) for p in CHARACTER_CLASSES])).withColumn(
        "n_symbols", _count("marks", SYMBOLS).cast("long")).drop("marks")
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    counts = [((F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("int")
              for w in known]
    shares = F.transform("classes", lambda n: n / F.greatest("n_chars", F.lit(1)))
    return rows.withColumn("common", F.array(*counts)).withColumn("classes", shares)


def _distance(left: str, right: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of the shares in a column from fixed shares."""
    def half(p: Column, mean: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / mean)).otherwise(0.0)

    terms = F.zip_with(left, F.array(*[F.lit(float(q)) for q in right]),
                       lambda p, q: half(p, (p + q) / 2) + half(q, (p + q) / 2))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.when(total.isNotNull(), F.sqrt(F.greatest(total / 2, F.lit(0.0))))


def _rest(shares: list[float]) -> list[float]:
    return [*shares, max(0.0, 1 - math.fsum(shares))]


def quality_rules(docs: DataFrame) -> DataFrame:
    """Verdict on every document of ``docs`` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in repeated phrases), kept, and the distances
    character_distance and word_distance (null where a text is too short). References come
    from all documents that pass the base rules, by their ``lang``: the median share of each
    character class, which junk can't shift, and the frequencies of the common words. A
    document is held against the closest reference, so a missing or wrong language does no
    harm. Without any reference only the base rules count.
    """
    table = stored(measures(docs).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "quality-measures")
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    references = table.where(~F.col("base_failed") & F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(
        F.array(*[F.percentile_approx(F.col("classes")[i], 0.5) for i in range(len(CHARACTER_CLASSES) + 1)]).alias("classes"),
        F.array(*[F.sum(F.col("common")[i]) for i in range(len(known))]).alias("common")).collect()
    table = table.withColumn("classes", F.concat("classes", F.array(
        F.greatest(F.lit(0.0), 1 - F.aggregate("classes", F.lit(0.0), lambda a, b: a + b)))))
    words = []
    for lang, _, counts in references:
        own = [known.index(w) for w in COMMON_WORDS[lang]]
        table = table.withColumn(f"seen_{lang}", F.array(*[F.col("common")[i] for i in own]))
        total = F.aggregate(f"seen_{lang}", F.lit(0), lambda a, b: a + b)
        table = table.withColumn(f"shares_{lang}", F.when(total >= LEAST_COMMON, F.transform(
            f"seen_{lang}", lambda n: n / total)))
        if everything := sum(counts[i] for i in own):
            words.append(_distance(f"shares_{lang}", [counts[i] / everything for i in own]))
    characters = [_distance("classes", _rest(list(r["classes"]))) for r in references]
    nothing = F.lit(None).cast("double")
    table = (table.withColumn("character_distance", F.when(
        F.col("n_chars") >= LEAST_CHARS, F.array_min(F.array(*characters)) if characters else nothing))
        .withColumn("word_distance", F.array_min(F.array(*words)) if words else nothing))
    strange = (F.coalesce(F.col("character_distance") > MAX_CHARACTER_DISTANCE, F.lit(False))
               | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False)))
    return table.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & ~strange).alias("kept"), "character_distance", "word_distance")
