"""Quality rules: does a document's make-up fit its language?

Two histograms describe a document: the share of each character class, and the
share of each common word of its language. Both are compared with the
language's reference by Jensen-Shannon distance (0: equal, 1: nothing in
common). The references are counted over the whole input, so no word lists are
built in. A few words follow their language's shares only roughly, so the
limits on both distances widen for short texts by the distance that chance
alone adds at their length.

Everything runs as Spark expressions within one row. The references are written
once, so that Spark knows their size: a few languages are broadcast, very many
are joined by a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import materialize

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"

CLASSES = ("upper", "space", "digit", "punctuation", "other")  # what is left are other letters

# A common word makes up at least this share of its language's words, so a language has at most 200 of them.
COMMON_SHARE = 0.005
# The distinct words of a language are looked through in this many slices.
SLICES = 256
# The limits hold as they are from this many characters and words on; below, they widen.
FULL_CHARS = 200
FULL_WORDS = 100
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _repeated_words(words: Column) -> Column:
    """Words covered by eight-word windows that occur at least twice in the text."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; their starts, in order, give the union of eight-word spans.
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(order, lambda s: F.transform(
            F.filter(F.transform(s, lambda e, k: F.struct(e.i.alias("i"), (
                F.coalesce(F.get(s, k - 1).h == e.h, F.lit(False))
                | F.coalesce(F.get(s, k + 1).h == e.h, F.lit(False))).alias("twice"))), lambda e: e.twice),
            lambda e: e.i))
        return _let(F.sort_array(starts), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(8), F.coalesce(F.get(p, k + 1) - at, F.lit(8)))),
            F.lit(0), lambda total, n: total + n))

    def joined(h: Column, step: int) -> Column:
        """Hashes of windows twice as long, from those of two neighbours ``step`` words apart."""
        return F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b))

    def judged(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows))

    hashed = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _let(joined(one, 1), lambda two: _let(
        joined(two, 2), lambda four: F.slice(joined(four, 4), F.lit(1), F.size(four) - 7))))
    return F.when(F.size(words) < 9, F.lit(0)).otherwise(_let(hashed, judged)).cast("long")


def _signs(text: Column) -> Column:
    """What remains of a text without letters and white space: digits, punctuation and other signs."""
    return F.regexp_replace(text, rf"[\p{{L}}{SPACE}]+", "")


def _class_counts(text: Column, signs: Column) -> Column:
    """Characters per class, given the text's signs."""
    def without(pattern: str, of: Column) -> Column:
        return F.length(F.regexp_replace(of, pattern, "")).cast("double")

    return F.array(without(r"[^\p{Lu}]+", text), without(f"[^{SPACE}]+", text), without(r"[^\p{Nd}]+", signs),
                   without(r"[^.,;:!?'\"()\-]+", signs), without(r"[\p{Nd}.,;:!?'\"()\-]+", signs))


def _shares(counts: Column, total: Column) -> Column:
    """Shares of ``total`` with the rest as a last entry."""
    return _let(counts, lambda each: F.concat(
        F.transform(each, lambda n: n / total),
        F.array(1 - F.aggregate(each, F.lit(0.0), lambda a, n: a + n) / total)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two aligned histograms, base 2: 0 to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)))


def _compared(shares: Column, reference: Column, n: Column, largest: float, full: int) -> Column:
    """``distance`` of a text's shares from the reference, and whether it ``fits``; null without text or reference.

    ``n`` counts what the shares are of. Drawing n times from the reference
    gives a squared distance of about (1 - p) / (8 n ln 2) per entry of share p,
    and p / 2 where the entry is too rare to be drawn. What a text shorter than
    ``full`` has more of this than one of ``full`` is added to the limit.
    """
    def chance(ref: Column, draws: Column) -> Column:
        return F.aggregate(ref, F.lit(0.0), lambda total, p: total + F.least(
            p / 2, (1 - p) / (8 * math.log(2) * draws)))

    def against(ref: Column) -> Column:
        limit = F.when(n >= full, F.lit(largest)).otherwise(
            F.sqrt(largest ** 2 + chance(ref, n) - chance(ref, F.lit(full))))
        return _let(jensen_shannon(shares, ref), lambda d: F.struct(d.alias("distance"), (d <= limit).alias("fits")))

    return F.when((n > 0) & reference.isNotNull(), _let(reference, against))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Per language, over all documents: class shares, common words and their shares.

    A null language is a language of its own. However rare a language is, it has
    a reference; one of a few documents says little, as each of them shapes it.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("ref_lang"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    classes = (rows.select("ref_lang", F.length("text").alias("n_chars"),
                           _let(_signs(F.col("text")), lambda signs: _class_counts(F.col("text"), signs)).alias("c"))
               .groupBy("ref_lang")
               .agg(F.sum("n_chars").alias("chars"), *[F.sum(F.col("c")[i]).alias(f"c{i}") for i in range(len(CLASSES))]))
    class_shares = classes.where("chars > 0").select("ref_lang", _shares(
        F.array(*[F.col(f"c{i}") for i in range(len(CLASSES))]), F.col("chars")).alias("ref_classes"))
    counts = (rows.select("ref_lang", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("ref_lang", "word").agg(F.count("*").alias("n")))
    # A word common in its language is at least as common in its slice, so each slice leaves few words to compare
    # with the whole language. The first word of a slice brings the slice's total along.
    by_count = Window.partitionBy("ref_lang", F.pmod(F.xxhash64("word"), F.lit(SLICES))).orderBy(F.desc("n"), "word")
    whole = by_count.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    common = (counts.select("ref_lang", "word", "n", F.sum("n").over(whole).alias("total"),
                            F.row_number().over(by_count).alias("place"))
              .where((F.col("place") == 1) | (F.col("n") >= COMMON_SHARE * F.col("total")))
              .groupBy("ref_lang").agg(F.sum(F.when(F.col("place") == 1, F.col("total"))).alias("n_words"),
                                       F.collect_list(F.struct("word", "n")).alias("found"))
              .select("ref_lang", F.array_sort(F.transform(
                  F.filter("found", lambda w: w.n >= COMMON_SHARE * F.col("n_words")),
                  lambda w: F.struct(w.word.alias("word"), (w.n / F.col("n_words")).alias("share")))).alias("common"))
              .where(F.size("common") > 0))
    return materialize(class_shares.join(common, "ref_lang", "left").select(
        "ref_lang", "ref_classes", F.col("common.word").alias("ref_words"), F.col("common.share").alias("ref_shares")),
        "language-references")


def judge(docs: DataFrame, references: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Two structs per row: ``doc`` with the input's columns, ``quality`` with measurements and verdict.

    ``quality`` holds n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, class_distance, word_distance, base_failed and kept. Null
    and empty texts have no words and fail the base rules. Distances are null,
    and do not reject, where the text is empty or its language has no
    reference. Repeated rows are judged alike, texts of any length by all their
    words. An empty table gives no rows.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"), F.coalesce(F.col(lang), F.lit("")).alias("key"))
    body = F.col("body")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))

    def measured(w: Column) -> Column:
        n_words = F.size(w).cast("long")
        outside = lambda refs: F.transform(refs, lambda c: (F.size(w) - F.size(F.array_remove(w, c))).cast("double"))
        common = _compared(
            _shares(outside(F.col("ref_words")), n_words),
            F.concat("ref_shares", F.array(1 - F.aggregate("ref_shares", F.lit(0.0), lambda a, s: a + s))),
            n_words, MAX_WORD_DISTANCE, FULL_WORDS)
        return F.struct(
            n_words.alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"), common.alias("common"))

    by_sign = _let(_signs(body), lambda signs: F.struct(
        F.regexp_count(signs, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _compared(_shares(_class_counts(body, signs), F.length(body)), F.col("ref_classes"), F.length(body),
                  MAX_CLASS_DISTANCE, FULL_CHARS).alias("classes")))
    by_word = _let(_words(body), measured)
    by_line = _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))

    def verdict(m: Column) -> Column:
        failed = (m.w.n_words < 20) | (100 * m.w.n_repeat_words > 30 * m.w.n_words)
        fits = F.coalesce(m.s.classes.fits, F.lit(True)) & F.coalesce(m.w.common.fits, F.lit(True))
        return F.struct(m.w.n_words.alias("n_words"), m.w.word_chars.alias("word_chars"),
                        m.s.n_symbols.alias("n_symbols"), m.n_dup_lines.alias("n_dup_lines"),
                        m.w.n_repeat_words.alias("n_repeat_words"), failed.alias("base_failed"),
                        (~failed & fits).alias("kept"), m.s.classes.distance.alias("class_distance"),
                        m.w.common.distance.alias("word_distance"))

    quality = _let(F.struct(by_word.alias("w"), by_sign.alias("s"), by_line.alias("n_dup_lines")), verdict)
    return (rows.join(references, F.col("key") == F.col("ref_lang"), "left")
            .select("doc", quality.alias("quality")))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they came."""
    judged = judge(docs, language_references(docs, text, lang), text, lang)
    return judged.where("quality.kept").select("doc.*")
