"""Quality rules whose cutoffs are chosen on labelled documents with a guaranteed false-rejection rate.

Each rule compares one ratio of a document (symbols, repeated lines, repeated passages, word
length) with a cutoff from a fixed grid. Each stratum chooses its rules one after the other: the
next is the one that, of the documents no chosen rule rejects, rejects the most bad ones over the
good ones. It must reject more bad than good ones, and the exact binomial test must show that all
chosen rules together falsely reject less than the share ``risk``. ``error`` is divided among all
sets of cutoffs that could have been chosen, so the choice may look at the same labels as the test.

Null or empty texts have no words and fail the base rules. Documents with a null stratum form a
stratum of their own. Null, conflicting or missing labels count as unlabelled; without labels only
the base rules decide. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import SPACES, let, without, words
from riskloom.session import materialize

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
# A document fails a rule when its ratio is above the cutoff.
GRID = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
    "repeated_word_share": (0.02, 0.05, 0.08, 0.1, 0.12, 0.15, 0.18, 0.2),
    "chars_per_word": (6.5, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
}


def repeated_window_words(word_array: Column, size: int = WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found twice or more, the first copy included."""

    def covered(keys: Column) -> Column:
        def marked(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda x, i: F.coalesce(
                (F.get(ordered, i - 1)["key"] == x["key"]) | (F.get(ordered, i + 1)["key"] == x["key"]),
                F.get(ordered, i - 1)["key"] == x["key"], F.get(ordered, i + 1)["key"] == x["key"], F.lit(False)))
            starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
            first = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
            return F.aggregate(starts, first, lambda a, at: F.struct(
                (a["n"] + F.least(F.lit(size), at - a["last"])).alias("n"), at.alias("last")), lambda a: a["n"])

        pairs = F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(let(F.array_sort(pairs), marked))

    def windows(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) < size, 0).otherwise(let(keys, covered))

    return let(word_array, windows).cast("long")


def with_measures(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` packed into ``row``, beside the measures of each text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    packed = df.select(F.struct(*keep).alias("row"), text.alias("text"), words(F.col(text_col)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    packed = packed.select("row", F.size("words").cast("long").alias("n_words"),
                           F.length(without(F.col("text"), SPACES)).cast("long").alias("word_chars"),
                           (F.length("text") - F.length(without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
                           let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
                           .alias("lines"),
                           repeated_window_words(F.col("words")).alias("n_repeat_words"))
    return packed.select("row", "n_words", "word_chars", "n_symbols", F.col("lines.n").cast("long").alias("n_lines"),
                         (F.col("lines.n") - F.col("lines.kinds")).cast("long").alias("n_dup_lines"), "n_repeat_words")


def ratios() -> dict[str, Column]:
    """The ratio that each rule looks at, from the measures."""
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "repeated_line_share": F.coalesce(F.try_divide(F.col("n_dup_lines"), F.col("n_lines")), F.lit(0.0)),
        "repeated_word_share": per_word("n_repeat_words"),
        "chars_per_word": per_word("word_chars"),
    }


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X binomial with ``trials`` and ``rate``; 1 where that is over a half."""
    odds = math.log(rate / (1 - rate))
    first = F.struct((trials * math.log1p(-rate)).cast("double").alias("term"),
                     (trials * math.log1p(-rate)).cast("double").alias("total"))

    def add(a: Column, i: Column) -> Column:
        def both(term: Column) -> Column:
            high, low = F.greatest(a["total"], term), F.least(a["total"], term)
            return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))
        return let((a["term"] + F.log((trials - i + 1) / i) + odds).cast("double"), both)

    steps = F.when(successes >= 1, F.sequence(F.lit(1).cast("long"), successes.cast("long"))).otherwise(
        F.array().cast("array<long>"))
    return F.when(successes >= trials * rate, 1.0).otherwise(F.aggregate(steps, first, add, lambda a: F.exp(a["total"])))


def choose_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per labelled stratum: ``stratum`` and ``cutoffs``, a map from rule to cutoff, empty if none is certified.

    ``labelled`` holds ``stratum``, ``good`` (boolean) and the measures of documents that pass the
    base rules. Strata never share cutoffs: what spares the good documents of one language can
    reject nearly all of another, such as one written without blanks.
    """
    # Equal parts of the error go to the sets of one cutoff, of two, and so on.
    levels = [error / len(GRID) / sum(math.prod(map(len, grids)) for grids in combinations(GRID.values(), n))
              for n in range(1, len(GRID) + 1)]
    # Documents with the same highest cutoff below each ratio are rejected alike, so counts of such groups are enough.
    below = [F.coalesce(F.greatest(*[F.when(ratio > cut, float(cut)) for cut in GRID[name]]), F.lit(0.0)).alias(name)
             for name, ratio in ratios().items()]
    alike = labelled.select("stratum", "good", *below).groupBy("stratum", *GRID).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    alike = materialize(alike, "quality_counts")
    chosen = alike.groupBy("stratum").agg(F.sum("good").alias("all_good")).select(
        "stratum", "all_good", F.lit(0).cast("long").alias("lost"), F.create_map().cast("map<string,double>").alias("cutoffs"))
    # Strata with fewer good documents cannot certify anything, so no test is spent on them.
    enough = math.ceil(math.log(levels[0]) / math.log1p(-risk))
    strata = max(1, chosen.where(F.col("all_good") >= enough).count())
    count = lambda name, cut, kind: F.sum(F.when(F.col(name) >= cut, F.col(kind)).otherwise(0))
    added = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(float(cut)).alias("cut"), count(name, cut, "good").alias("loses"),
                               count(name, cut, "bad").alias("catches")) for name in GRID for cut in GRID[name]])
    for level in levels:
        rejected = [F.coalesce(F.col(name) >= F.try_element_at("cutoffs", F.lit(name)), F.lit(False)) for name in GRID]
        left = alike.join(chosen, "stratum").where(~(rejected[0] | rejected[1] | rejected[2] | rejected[3]))
        tried = left.groupBy("stratum", "all_good", "lost").agg(added.alias("added"), F.any_value("cutoffs").alias("cutoffs"))
        tried = tried.select("stratum", "all_good", "lost", "cutoffs", F.inline("added"))
        tried = tried.where((F.col("catches") > F.col("loses")) & ~F.map_contains_key("cutoffs", F.col("rule")))
        passed = tried.where(binomial_tail(F.col("lost") + F.col("loses"), F.col("all_good"), risk) <= level / strata)
        # Of equal gains the one that loses fewer good documents, then the higher cutoff.
        order = F.struct(F.col("catches") - F.col("loses"), -F.col("loses"), "rule", "cut")
        best = materialize(passed.groupBy("stratum").agg(F.max_by(F.struct("rule", "cut", "loses"), order).alias("next")), "quality_rule")
        if best.isEmpty():
            break
        more = F.when(F.col("next").isNull(), F.col("cutoffs")).otherwise(
            F.map_concat("cutoffs", F.create_map("next.rule", "next.cut")))
        chosen = chosen.join(best, "stratum", "left").select(
            "stratum", "all_good", (F.col("lost") + F.coalesce("next.loses", F.lit(0))).alias("lost"), more.alias("cutoffs"))
    return chosen.select("stratum", "cutoffs")


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(f"row.{column}").cast("string"), F.lit("")).alias("stratum")


def learn_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                  risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum from measured documents and ``labels`` (``id_col``; ``quality`` 1 good, 0 bad).

    The cutoffs of a stratum together reject at most the share ``risk`` of its good documents; this
    holds for all strata at once with probability ``1 - error``. Returned as one small written table.
    """
    known = labels.groupBy(F.col(id_col).alias("labelled")).agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
    known = known.where("low = high").select("labelled", (F.col("low") == 1).alias("good"))
    sample = measured.where(~_base_failed()).select(F.col(f"row.{id_col}").alias("id"), _stratum(stratum_col), *MEASURES)
    sample = sample.join(known, F.col("id") == F.col("labelled")).drop("id", "labelled")
    return materialize(choose_cutoffs(sample, risk, error), "quality_cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    The base rules reject under ten words, or over a fifth of the words in repeated windows.
    ``kept`` is false where they do or where a cutoff of the document's own stratum is passed; in
    strata without cutoffs the base rules alone decide.
    """
    judged = measured.withColumn("stratum", _stratum(stratum_col)).join(cutoffs, "stratum", "left")
    above = [F.coalesce(ratio > F.try_element_at("cutoffs", F.lit(name)), F.lit(False)) for name, ratio in ratios().items()]
    passed = ~_base_failed() & ~(above[0] | above[1] | above[2] | above[3])
    return judged.select(*measured.columns, _base_failed().alias("base_failed"), passed.alias("kept"))
