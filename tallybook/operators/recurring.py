"""Detecting recurring payments in a ledger.

1. Party groups: per account, spellings of a payment party within edit
   distance 3 are linked; a connected component of three or more names is
   one group (DBSCAN with ``min_samples=3`` over distinct names reduces to
   this).  Other names stay alone.
2. Series: within a party group every row is a point; rows whose
   description prefixes (150 characters) are within
   ``0.1 * max(mean description length, 10)`` are linked, and components of
   three or more rows are candidate series.
3. Gaps between consecutive rows of a series, scored by the local outlier
   factor (Breunig et al., 2000) with five neighbours.  Neighbours are sought
   among days and different gaps, so no task sorts the rows of a series.
4. A series is regular when the inlier gaps' sample deviation is at most 4
   days and their floored median is positive; the median gives the step.

``order`` names the columns that, after ``date``, order rows of equal date
(``["posting_id"]`` for the feed).  All steps are joins, aggregations and
windows over bounded partitions; of a series only its different gaps are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tallybook.columns import MONEY
from tallybook.functions import gap_scores
from tallybook.functions.gap_scores import score_batches
from tallybook.functions.tasks import ship_by_value
from tallybook.operators.similarity import similar_groups, similar_pairs
from tallybook.sources.tables import ensure_checkpoint_dir, written

ship_by_value(gap_scores.__name__)

PARTY_DISTANCE = 3
MIN_POINTS = 3
PREFIX_LENGTH = 150
LOF_LIMIT = 1.5
MAX_GAP_STD = 4.0
SERIES_KEYS = ["account_id", "party_group", "series"]


def party_pairs(ledger: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Pairs of distinct party names of one group within distance 3."""
    names = ledger.select(*keys, F.col("payment_party").alias("text")).distinct()
    return similar_pairs(names, keys, PARTY_DISTANCE).withColumnsRenamed({"a": "party_a", "b": "party_b"})


def cluster_parties(ledger: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Each distinct name with its group label (smallest name) and group size."""
    keys = list(keys)
    ensure_checkpoint_dir(ledger.sparkSession)
    names = ledger.select(*keys, "payment_party").distinct().checkpoint()
    grouped = F.col("size") >= MIN_POINTS
    return similar_groups(names, keys, PARTY_DISTANCE, "payment_party").select(
        *keys,
        F.col("v").alias("payment_party"),
        F.when(grouped, F.col("label")).otherwise(F.col("v")).alias("group_label"),
        F.when(grouped, F.col("size")).otherwise(F.lit(1)).cast("int").alias("group_size"),
    )


def attach_party_group(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    return ledger.join(
        groups.select("account_id", "payment_party", F.col("group_label").alias("party_group"), "group_size"),
        ["account_id", "payment_party"],
    )


def cluster_descriptions(grouped: DataFrame, noise: bool = True) -> DataFrame:
    """Adds ``series``: the smallest description prefix of the row's component
    of similar descriptions within its party group, or null for noise rows.

    Party groups of fewer than three rows are noise without a comparison.
    ``noise=False`` leaves noise rows out.  ``grouped`` is read twice."""
    ensure_checkpoint_dir(grouped.sparkSession)
    gkeys = ["account_id", "party_group"]
    rows = grouped.withColumn("_prefix", F.substring(F.col("description"), 1, PREFIX_LENGTH))
    prefixes = rows.groupBy(*gkeys, "_prefix").agg(
        F.count(F.lit(1)).alias("_w"), F.count("description").alias("_described"), F.sum(F.char_length("description")).alias("_chars")
    ).checkpoint()
    mean = F.try_divide(F.sum("_chars"), F.sum("_described"))
    eps = prefixes.groupBy(*gkeys).agg(F.floor(F.lit(0.1) * F.greatest(mean, F.lit(10.0))).cast("int").alias("_k"), F.sum("_w").alias("_rows"))
    eps = eps.filter(F.col("_rows") >= MIN_POINTS).drop("_rows")
    labels = similar_groups(prefixes.join(eps, gkeys).select(*gkeys, "_prefix", "_k", "_w"), gkeys, "_k", "_prefix", "_w")
    series = labels.filter(F.col("size") >= MIN_POINTS).select(*gkeys, F.col("v").alias("_prefix"), F.col("label").alias("series"))
    return rows.filter("_prefix IS NOT NULL").join(series, gkeys + ["_prefix"], "left" if noise else "inner").drop("_prefix")


def payment_gaps(series_rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows of non-null series with the days since the previous row.

    Only the first row of a day can have a gap other than zero, so neighbours
    are sought among a series' days, not among its rows: a series of any size
    has few days.  ``order`` must tell the rows of a day apart; where it
    doesn't, use :func:`gap_counts`.  ``series_rows`` is read twice.
    """
    rows = series_rows.filter(F.col("series").isNotNull())
    position = F.struct(*order)
    days = rows.groupBy(*SERIES_KEYS, "date").agg(F.min(position).alias("_first"))
    days = days.withColumn("_gap", _days_since_previous())
    gap = F.when(position.eqNullSafe(F.col("_first")), F.col("_gap")).otherwise(F.lit(0))
    return rows.join(days, [*SERIES_KEYS, "date"]).withColumn("gap_days", gap).drop("_first", "_gap")


def gap_counts(series_rows: DataFrame) -> DataFrame:
    """How often (``n``) each gap of :func:`payment_gaps` occurs in a series, without ordering its rows."""
    days = series_rows.filter(F.col("series").isNotNull()).groupBy(*SERIES_KEYS, "date").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.struct(_days_since_previous().alias("gap_days"), F.lit(1).cast("long").alias("n"))
    others = F.struct(F.lit(0).alias("gap_days"), (F.col("_rows") - 1).alias("n"))
    gaps = days.withColumn("_gaps", F.array(first, others)).select(*SERIES_KEYS, F.inline("_gaps")).filter("n > 0")
    return gaps.groupBy(*SERIES_KEYS, "gap_days").agg(F.sum("n").alias("n"))


def _days_since_previous() -> Column:
    previous = F.lag("date").over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    return F.datediff(F.col("date"), previous).cast("int")


def score_gaps(counts: DataFrame) -> DataFrame:
    """Adds ``lof`` and ``outlier`` to each different gap of a series (``gap_days, n``).

    Equal gaps have equal scores, and only series with at least six gaps have
    any.  A series' different gaps are scored as one list: it is short however
    many rows there are, since gaps that differ add up to the days it spans.
    """
    lists = counts.groupBy(*SERIES_KEYS).agg(F.sort_array(F.collect_list(F.struct("gap_days", "n"))).alias("_gaps"))
    scored = lists.mapInArrow(score_batches, StructType([*lists.schema.fields, StructField("_lofs", ArrayType(DoubleType()))]))
    gaps = scored.select(*SERIES_KEYS, F.inline(F.arrays_zip("_gaps", "_lofs")))
    return gaps.select(*SERIES_KEYS, "_gaps.*", F.col("_lofs").alias("lof")).withColumn("outlier", F.coalesce(F.col("lof") > F.lit(LOF_LIMIT), F.lit(False)))


def gap_outliers(gaps: DataFrame) -> DataFrame:
    """Adds ``lof`` and ``outlier`` to each row of :func:`payment_gaps`, which is read twice."""
    scores = score_gaps(gaps.groupBy(*SERIES_KEYS, "gap_days").agg(F.count(F.lit(1)).alias("n"))).drop("n")
    known = scores.filter(F.col("gap_days").isNotNull())
    return gaps.join(known, [*SERIES_KEYS, "gap_days"], "left").withColumn("outlier", F.coalesce("outlier", F.lit(False)))


def _deviation(days: Column, times: Column) -> Column:
    """Sample deviation of whole numbers, from exact sums, so that the order of rows can't change its last digits."""
    n, total = F.sum(F.when(days.isNotNull(), times)), F.sum(days * times)
    return F.when(n > 1, F.sqrt((n * F.sum(days * days * times) - total * total) / (n * (n - 1))))


def regular_series(scored: DataFrame) -> DataFrame:
    """Verdict and inferred step of every candidate series, from its gaps and how often each occurs (``n``)."""
    inlier = F.col("gap_days").isNotNull() & ~F.col("outlier")
    stats = scored.groupBy(*SERIES_KEYS).agg(
        F.sum("n").cast("int").alias("samples"),
        F.sum(F.when(F.col("outlier"), F.col("n")).otherwise(0)).cast("int").alias("outliers"),
        _deviation(F.when(inlier, F.col("gap_days").cast("long")), F.col("n")).alias("gap_std"),
        F.percentile(F.when(inlier, F.col("gap_days")), 0.5, F.col("n")).alias("_median"),
    )
    d = F.floor("_median").cast("int")
    regular = (F.col("gap_std").isNull() | (F.col("gap_std") <= MAX_GAP_STD)) & F.coalesce(d > 0, F.lit(False))
    with_verdict = stats.withColumns({"median_gap": d, "regular": regular})
    months = F.bround(F.col("median_gap") / F.lit(30.0), 0).cast("int")
    return with_verdict.select(
        *SERIES_KEYS,
        "samples",
        "outliers",
        "gap_std",
        "median_gap",
        "regular",
        F.when(F.col("regular"), F.when(F.col("median_gap") < 25, F.lit(0)).otherwise(months)).cast("int").alias("interval_months"),
        F.when(F.col("regular"), F.when(F.col("median_gap") < 25, F.col("median_gap")).otherwise(F.lit(0))).cast("int").alias("interval_days"),
    )


def detected_schedules(series_rows: DataFrame, verdicts: DataFrame, order: Sequence[str]) -> DataFrame:
    """One open-ended schedule per regular series.

    Amount: median of all the series' amounts, in whole cents rounded half to
    even.  Party and category come from the first row, the description note
    from the last one (rows ordered by date, then ``order``).
    """
    rows = series_rows.filter(F.col("series").isNotNull())
    position = F.struct("date", *order)
    per_series = rows.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_date"),
        F.min_by(F.struct("payment_party", "category"), position).alias("_first"),
        F.max_by("description", position).alias("_last_description"),
        F.median((F.col("amount") * 100).cast("long")).alias("_median_cents"),
    )
    regular = verdicts.filter(F.col("regular"))
    joined = per_series.join(regular, SERIES_KEYS)
    amount = (F.bround(F.col("_median_cents"), 0).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    return joined.select(
        *SERIES_KEYS,
        "first_date",
        F.col("_first.payment_party").alias("payment_party"),
        F.col("_first.category").alias("category"),
        amount.alias("amount"),
        "interval_months",
        "interval_days",
        F.floor("gap_std").cast("int").alias("gap_std_days"),
        "samples",
        "outliers",
        F.substring("_last_description", 1, 100).alias("last_description"),
    )


def find_series_rows(ledger: DataFrame, groups: DataFrame | None = None, noise: bool = True) -> DataFrame:
    """The ledger's rows with their party group and series, as a written table.

    ``noise=False`` leaves out rows that are in no series.  ``groups`` are those of :func:`cluster_parties`, if they are known
    already.  ``ledger`` is read twice, so hand over a written table.
    """
    groups = cluster_parties(ledger) if groups is None else groups
    return written(cluster_descriptions(written(attach_party_group(ledger, groups), "party_groups"), noise), "series")


def find_series(ledger: DataFrame, groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`find_series_rows` that are in a series, and the verdict on each series.

    The ledger has ``account_id``, ``date``, ``payment_party``,
    ``description``, ``amount`` and ``category``.
    """
    series_rows = find_series_rows(ledger, groups, noise=False)
    return series_rows, regular_series(score_gaps(gap_counts(series_rows)))


def detect_recurring(ledger: DataFrame, order: Sequence[str]) -> DataFrame:
    """The schedules behind a ledger's regular series."""
    return detected_schedules(*find_series(ledger), order)


def price_changes(series_rows: DataFrame, verdicts: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows of regular series whose amount differs from the row before, with the change in percent.

    The change compares sizes, so dearer payments and higher salaries are
    both positive; it is null after an amount of zero.
    """
    rows = series_rows.join(verdicts.filter("regular").select(*SERIES_KEYS), SERIES_KEYS)
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date", *order)
    changed = rows.withColumn("previous_amount", F.lag("amount").over(w)).filter("amount <> previous_amount")
    before, now = (F.abs(c).cast("double") for c in ("previous_amount", "amount"))
    return changed.select(
        *SERIES_KEYS, *order, "date", "payment_party", "previous_amount", "amount",
        F.when(before != 0, 100 * (now - before) / before).alias("change_percent"),
    )


def describe_detected(detected: DataFrame) -> DataFrame:
    """Frequency sentence and statistics note of each detected schedule."""
    months = F.col("interval_months")
    years = F.floor(months / 12).cast("int")
    rest = (months % 12).cast("int")
    step = F.concat(
        F.lit("every "),
        F.concat_ws(
            " and ",
            F.when(years != 0, F.concat(years.cast("string"), F.lit(" years"))),
            F.when(rest != 0, F.concat(rest.cast("string"), F.lit(" months"))),
            F.when(F.col("interval_days") != 0, F.concat(F.col("interval_days").cast("string"), F.lit(" days"))),
        ),
    )
    frequency = F.concat(step, F.lit(" starting from "), F.date_format("first_date", "yyyy-MM-dd"))
    deviation = F.coalesce(F.col("gap_std_days").cast("string"), F.lit("nan"))
    note = F.concat(
        F.lit("Stddev of interval is +/- "),
        deviation,
        F.lit(" days.\nBased on "),
        F.col("samples").cast("string"),
        F.lit(" samples with "),
        F.col("outliers").cast("string"),
        F.lit(" outliers.\nLast transaction description:\n"),
        F.col("last_description"),
        F.lit("[...]"),
    )
    return detected.select(
        *SERIES_KEYS, "payment_party", "amount", "category", frequency.alias("frequency"), note.alias("note")
    )
