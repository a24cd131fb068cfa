"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents whose measure reaches a cutoff.  Cutoffs are
not guessed: for every stratum (a language, normally), the documents
labelled good show how many of them the cutoffs would reject, and cutoffs
are allowed only if the exact binomial distribution rules out, at the chosen
confidence, that all rules together reject more than the tolerated share of
all good documents.  The allowed error is divided by the number of strata
(Bonferroni), so the guarantee holds for all of them together.

The rules of a stratum share one test by statistically equivalent blocks
(Tukey, 1947).  A block is what lies beyond the most extreme good document
left on one measure.  Whichever measure each block is taken from, k + 1
blocks hold too large a share of all good documents only as often as a
binomial count is k or less, as long as good documents do not decide the
choice.  So blocks are dealt to the rules in turn, in an order that the bad
documents settle, and every cutoff within a rule's blocks is allowed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.text import BLANK_CHARACTERS, BLANKS, let, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Shares between 0 and 1 that rules put a cutoff on, as (measure, out of measure); large shares are suspect.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("lines.again", "lines.all"),
}
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 200
#: Rejecting a good document costs as much as missing this many bad ones, by share.
FALSE_COST = 10


def _step(rule: str) -> Column:
    part, whole = (F.col(f"_measures.{name}") for name in RULES[rule])
    return F.floor(part / F.greatest(whole, F.lit(1)) * STEPS).cast("int")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of 8 words that occur twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        steps = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    # Most texts repeat nothing, which a hash set shows without sorting.
    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(counted).cast("long")


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the column ``_measures``, a struct of counts over each whole text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``,
    ``lines`` (``all`` lines with a word, and those equal to an earlier one,
    ``again``) and ``n_repeat_words``.  A null text has no words.  Every
    other column is left alone.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.btrim(line, F.lit(BLANK_CHARACTERS)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(body, BLANK_CHARACTERS, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            let(lines, lambda found: F.struct(F.size(found).alias("all"), (F.size(found) - F.size(F.array_distinct(found))).alias("again"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return documents.withColumn("_measures", let(split_words(F.col(text), BLANKS), counts))


def fails_base_rules(measures: str = "_measures") -> Column:
    """Too short to judge, or mostly repetition."""
    n = F.col(f"{measures}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def most_false_rejections(n: Column, share: float, confidence_left: Column) -> Column:
    """Largest k with P(Binomial(n, share) <= k) <= ``confidence_left``; -1 if there is none.

    Seeing at most k rejections among n good documents then proves, at that
    confidence, that the true share of rejections is below ``share``.  The
    terms are summed exactly, in logarithms, up to the expected count.
    """
    odds = math.log(share) - math.log1p(-share)
    start = F.struct((n * math.log1p(-share)).alias("log_term"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("k"))

    def add(acc: Column, i: Column) -> Column:
        total = acc["total"] + F.exp(acc["log_term"])
        following = acc["log_term"] + F.log((n - i).cast("double") / (i + 1)) + odds
        return F.struct(following.alias("log_term"), total.alias("total"), F.when(total <= confidence_left, i).otherwise(acc["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * share)), start, add, lambda acc: acc["k"])


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_share: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum and rule: ``stratum, rule, cutoff`` (in steps).

    ``measured`` comes from :func:`measure`; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad).  At most ``max_false_share`` of a stratum's
    good documents are rejected by all its rules together, with probability
    1 - ``error`` over all strata.  Among the allowed cutoffs, the one that
    rejects most bad documents net of good ones wins, the mildest on a tie.
    A stratum with too few labels, or a rule that finds nothing bad, gets no
    cutoff; with just enough labels, only the rule whose measure is largest
    among the bad documents gets one.  Rows without a label or id take no part; a null stratum is one
    of its own, named "".  A document labelled twice counts by its lowest
    label.
    """
    truth = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("_good"))
    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step")) for rule in RULES])
    # Measures alone are shuffled, not texts; documents that fail the base rules are rejected without any cutoff.
    seen = (
        measured.filter(~fails_base_rules())
        .select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), steps.alias("steps"))
        .join(truth, "doc_id")
        .select("stratum", "_good", F.explode("steps").alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.sum("_good").alias("good"), F.sum(1 - F.col("_good")).alias("bad"))
    )
    every = Window.partitionBy("stratum", "rule")
    from_here = every.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    rejected = seen.select(
        "stratum", "rule", "step",
        F.sum("good").over(every).alias("n_good"), F.sum("bad").over(every).alias("n_bad"),
        F.sum("good").over(from_here).alias("good_out"), F.sum("bad").over(from_here).alias("bad_out"),
        F.sum(F.col("bad") * F.col("step")).over(every).alias("bad_steps"),
    )
    order = F.sort_array(F.collect_set(F.struct((-F.col("bad_steps")).alias("first"), "rule")))["rule"]
    sizes = rejected.groupBy("stratum").agg(F.max("n_good").alias("n"), order.alias("order")).withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    most = most_false_rejections(F.col("n"), max_false_share, F.lit(error) / F.col("strata"))
    dealt = sizes.withColumn("most", most).select("stratum", "most", F.posexplode("order").alias("turn", "rule"))
    allowed = dealt.select("stratum", "rule", F.ceil((F.col("most") + 1 - F.col("turn")) / len(RULES)).alias("blocks"))
    gain = F.col("bad_out") / F.col("n_bad") - FALSE_COST * F.col("good_out") / F.greatest("n_good", F.lit(1))
    return (
        rejected.join(allowed, ["stratum", "rule"])
        .filter((F.col("good_out") < F.col("blocks")) & (F.col("step") > 0) & (F.col("bad_out") > 0) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct(gain.alias("gain"), "step"))["step"].alias("cutoff"))
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``_kept``: false if a base rule or a cutoff of its stratum rejects the document.

    A stratum without cutoffs is judged by the base rules alone.  Cutoffs are
    broadcast: a stratum has one only if it holds about
    ln(strata / error) / max_false_share good labels, some 220 by default
    with four strata, so they stay a tiny share of the labels.
    """
    limits = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs")
    )
    own = F.coalesce(F.col(stratum).cast("string"), F.lit("")) == F.col("_stratum")
    over = [F.coalesce(_step(rule) >= F.col("_cutoffs")[rule], F.lit(False)) for rule in RULES]
    kept = ~reduce(Column.__or__, over, fails_base_rules())
    return measured.join(F.broadcast(limits), own, "left").withColumn("_kept", kept).drop("_stratum", "_cutoffs")
