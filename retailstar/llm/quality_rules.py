"""Quality rules whose cutoffs are chosen so that few good documents are rejected, with a guarantee.

Every rule rejects documents whose value exceeds a cutoff. For each stratum and rule, cutoffs are
tried from the most lenient to the strictest on labelled documents. A cutoff passes if the exact
binomial test shows, at the corrected level, that it rejects at most `risk` of the good documents;
the first one that fails ends the sequence, so no further correction is needed within it. Between
strata and rules the level is divided by their number. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.scratch import Scratch

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: What each rule measures, as a share between 0 and 1; large values are suspicious.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
#: Cutoffs from the most lenient to the strictest.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02]

#: A good document lost weighs as much as so many bad ones kept.
GOOD_WEIGHT = 10

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def _once(value: Column, body) -> Column:
    """body(value), with value computed a single time however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending starts."""
    total = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["n"] + at + REPEAT_WORDS - F.greatest(at, seen["end"])).alias("n"),
            (at + REPEAT_WORDS).alias("end")))
    return total["n"]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WORDS words that occur at least twice in the text."""

    def count(windows: Column) -> Column:
        def starts(ordered: Column) -> Column:
            same = lambda i, j: F.get(ordered, j)["hash"] == F.get(ordered, i)["hash"]
            marked = F.transform(
                ordered,
                lambda x, i: F.when(F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), x["at"]))
            return F.array_sort(F.filter(marked, lambda at: at.isNotNull()))

        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _covered(_once(F.array_sort(placed), starts)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _once(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - REPEAT_WORDS + 1), lambda i: F.xxhash64(F.slice(h, i, REPEAT_WORDS))))
    return F.when(F.size(words) <= REPEAT_WORDS, 0).otherwise(_once(windows, count))


def measures(documents: DataFrame) -> DataFrame:
    """Counts over every whole text; a null text counts as empty.

    n_words; word_chars (code points in words); n_symbols; n_capitals; n_lines (lines with a word);
    n_dup_lines (those equal to an earlier one); n_repeat_words (words in eight-word windows that
    occur more than once, the first occurrence included).
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id", F.col("lang").alias("stratum"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    joined = split.withColumn("solid", F.array_join("words", ""))
    without = lambda pattern: F.length("solid") - F.length(F.regexp_replace("solid", pattern, ""))
    counts = {
        "n_words": F.size("words"), "word_chars": F.length("solid"), "n_symbols": without(_SYMBOLS),
        "n_capitals": without(r"\p{Lu}+"), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    return joined.select("doc_id", "stratum", *[c.cast("bigint").alias(name) for name, c in counts.items()])


def log_binomial_tail(rejected: Column, n: Column, risk: float) -> Column:
    """log P(X <= rejected) for X ~ Binomial(n, risk); 0 where rejected is at or above the mean.

    Terms follow from each other and are added as logarithms, so that large n do not underflow.
    """
    odds = F.log(F.lit(risk / (1 - risk)))
    first = n * F.log(F.lit(1 - risk))
    state = F.struct(first.alias("term"), first.alias("total"))

    def add(sums: Column, i: Column) -> Column:
        term = sums["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, sums["total"]), F.least(term, sums["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.when(rejected >= n * risk, 0.0).otherwise(F.aggregate(steps, state, add)["total"])


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float, error: float) -> DataFrame:
    """stratum, cutoffs (map of rule to cutoff): the rules that hold in a stratum.

    Among the cutoffs that pass, the one that gains most is taken, the most lenient one on a tie: a
    bad document rejected counts 1, a good one -GOOD_WEIGHT. A rule that gains nothing is left out.
    The table has one row per stratum.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # A value's level: how many cutoffs it exceeds, counted from the strictest.
    level = lambda rule: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cut: _share(rule) > cut))
    values = F.array(*[F.struct(F.lit(rule).alias("rule"), level(rule).alias("level")) for rule in RULES])
    held_out = (
        measured.where(~base_failed()).join(known, "doc_id")
        .select("stratum", "quality", F.inline(values))
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))
    every = (
        held_out.select("stratum", "rule").distinct()
        .withColumn("try", F.explode(F.sequence(F.lit(1), F.lit(len(CUTOFFS))))))
    group = Window.partitionBy("stratum", "rule")
    # The cutoff with number t (1: most lenient) rejects the levels above len(CUTOFFS) - t.
    tried = (
        every.join(held_out.withColumn("try", len(CUTOFFS) - F.col("level") + 1), ["stratum", "rule", "try"], "full")
        .fillna(0, ["good", "bad"])
        .withColumns({
            "n": F.sum("good").over(group),
            "good": F.sum("good").over(group.orderBy("try")),
            "bad": F.sum("bad").over(group.orderBy("try")),
        }).where(F.col("try") <= len(CUTOFFS)))
    tests = F.greatest(F.lit(1), held_out.select("stratum", "rule").distinct().agg(F.count("rule")).scalar())
    passed = log_binomial_tail(F.col("good"), F.col("n"), risk) <= F.log(F.lit(error) / tests)
    gain = F.col("bad") - GOOD_WEIGHT * F.col("good")
    best = (
        tried.withColumn("passed", F.min(passed).over(group.orderBy("try"))).where("passed")
        .withColumn("gain", gain).where("gain > 0")
        .groupBy("stratum", "rule").agg(F.max_by("try", F.struct("gain", -F.col("try"))).alias("try")))
    cutoff = F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("try"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", cutoff))).alias("cutoffs"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def quality_rules(documents: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs with a bounded false rejection rate.

    documents: doc_id, text, lang (the stratum); labels: doc_id, quality (1 good, 0 bad, null unknown).
    With probability 1 - error, every chosen cutoff rejects at most `risk` of the good documents of
    its stratum that pass the base rules.

    Returns one row per input row: doc_id, the counts of `measures`, base_failed, kept, and broken
    (the rules whose cutoff the document exceeds). A null or empty text fails the base rules. A null
    language is a stratum of its own. Without enough labels a stratum has no cutoffs, and the base
    rules decide alone. Repeated rows are judged one by one; a repeated label counts once.
    """
    scratch = Scratch(documents.sparkSession, "quality-rules")
    measured = scratch.store(measures(documents), "measures")
    cutoffs = choose_cutoffs(measured, labels, risk, error).withColumnRenamed("stratum", "of")
    limits = lambda rule: F.col("cutoffs")[rule]
    broken = F.array_compact(F.array(*[F.when(_share(rule) > limits(rule), F.lit(rule)) for rule in RULES]))
    return (
        measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumns({"base_failed": base_failed(), "broken": broken})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .drop("stratum", "of", "cutoffs"))
