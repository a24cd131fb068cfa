"""Monthly and per-category reports over a ledger.

Every report groups by ``keys`` (normally ``["account_id"]``) so many books
run at once and never affect each other.  Aggregations are partial (map-side
combine) before their shuffle; month gap filling works on the already
aggregated monthly rows of each book, bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.columns import MONEY, UNKNOWN_INCOME, UNKNOWN_PAYMENT
from tallybook.functions.dates import month_sequence, month_start, months_spanned
from tallybook.operators.ledger import is_internal

KEYS = ("account_id",)


def with_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("month", month_start(F.col("date")))


def fill_months(totals: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Adds zero rows for months between each book's first and last month.

    ``totals`` holds at most one row per key and month.  Each book's monthly
    rows (bounded by the calendar, not by the data volume) are gathered into
    one map, and the month sequence is exploded from it: one pass, with no
    second branch over the data to find the month range.
    """
    keys = list(keys)
    types = dict(totals.dtypes)
    per_book = totals.groupBy(*keys).agg(
        F.min("month").alias("_lo"),
        F.max("month").alias("_hi"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*value_cols)))).alias("_by_month"),
    )
    months = per_book.select(*keys, "_by_month", F.explode(month_sequence(F.col("_lo"), F.col("_hi"))).alias("month"))
    found = F.element_at(F.col("_by_month"), F.col("month"))
    return months.select(
        *keys,
        "month",
        *[F.coalesce(found[c], F.lit(0)).cast(MONEY if types[c].startswith("decimal") else types[c]).alias(c) for c in value_cols],
    )


def monthly_totals(rows: DataFrame, value: str = "amount", keys: Sequence[str] = KEYS) -> DataFrame:
    """Sum of ``value`` per book and calendar month, empty months as zero."""
    keys = list(keys)
    totals = with_month(rows).groupBy(*keys, "month").agg(F.sum(value).cast(MONEY).alias("total"))
    return fill_months(totals, keys, ["total"])


def monthly_category(rows: DataFrame, out: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Signed sum of amount per book, month and category; no zero rows."""
    keys = list(keys)
    return with_month(rows).groupBy(*keys, "month", "category").agg(F.sum("amount").cast(MONEY).alias(out))


def monthly_line_items(ledger: DataFrame) -> DataFrame:
    """The rows behind the monthly income, payment and internal charts.

    ``label`` is the date as dd.MM.yyyy, '<br>', and the party's first 40
    characters.
    """
    internal = is_internal()
    kind = (
        F.when(internal, F.lit("internal"))
        .when(F.col("amount") < 0, F.lit("payment"))
        .when(F.col("amount") > 0, F.lit("income"))
    )
    value = F.when(internal, F.col("amount")).when(F.col("amount") < 0, -F.col("amount")).otherwise(F.col("amount"))
    label = F.concat(F.date_format("date", "dd.MM.yyyy"), F.lit("<br>"), F.substring("payment_party", 1, 40))
    return (
        with_month(ledger)
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("account_id", "posting_id", "month", "category", "kind", value.cast(MONEY).alias("value"), label.alias("label"))
    )


def date_bounds(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return ledger.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )


def months_in_ledger(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Whole months each book spans (income rows included)."""
    return (
        ledger.groupBy(*keys)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .withColumn("months", months_spanned(F.col("first_date"), F.col("last_date")))
    )


def category_spend(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Absolute sum of negative amounts per book and category; refunds not netted."""
    return (
        ledger.filter(F.col("amount") < 0)
        .groupBy(*keys, "category")
        .agg(F.abs(F.sum("amount")).cast(MONEY).alias("spend"))
    )


def category_report(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Spend, months spanned, monthly average and share of spend per category.

    One aggregation per book and category carries the spend and the date
    range; the book's span and total spend come from a window over those
    few rows, so the ledger is read once.
    """
    keys = list(keys)
    per_category = ledger.groupBy(*keys, "category").agg(
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("_neg"),
        F.min("date").alias("_lo"),
        F.max("date").alias("_hi"),
    )
    book = Window.partitionBy(*keys)
    spans = per_category.withColumns({"_book_lo": F.min("_lo").over(book), "_book_hi": F.max("_hi").over(book)})
    spend = spans.filter(F.col("_neg").isNotNull()).withColumns(
        {
            "spend": F.abs(F.col("_neg")).cast(MONEY),
            "months": months_spanned(F.col("_book_lo"), F.col("_book_hi")),
        }
    )
    return spend.select(
        *keys,
        "category",
        "spend",
        "months",
        F.when(F.col("months") > 0, F.col("spend").cast("double") / F.col("months")).alias("average"),
        (F.lit(100.0) * F.col("spend").cast("double") / F.sum(F.col("spend").cast("double")).over(book)).alias("share"),
    )


def _quantile(values: str, n: str, p: float):
    pos = F.least(F.greatest(F.lit(p) * F.col(n) - F.lit(0.5), F.lit(0.0)), F.col(n) - F.lit(1.0))
    lo = F.floor(pos)
    hi = F.ceil(pos)
    v_lo = F.element_at(F.col(values), (lo + 1).cast("int"))
    v_hi = F.element_at(F.col(values), (hi + 1).cast("int"))
    return v_lo + (pos - lo) * (v_hi - v_lo)


def category_distribution(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Box-plot statistics of each category's monthly net amounts.

    One value per month with rows; the per-category array is bounded by the
    number of calendar months, so sorting it in one row is safe.  Quantiles
    interpolate at zero-based position ``p*n - 0.5``, clamped to the array.
    """
    keys = list(keys)
    nets = monthly_category(ledger, "net", keys)
    arrays = nets.groupBy(*keys, "category").agg(
        F.sort_array(F.collect_list(F.col("net").cast("double"))).alias("v")
    ).withColumn("n", F.size("v"))
    stats = arrays.select(
        *keys,
        "category",
        "v",
        "n",
        _quantile("v", "n", 0.25).alias("q1"),
        _quantile("v", "n", 0.5).alias("median"),
        _quantile("v", "n", 0.75).alias("q3"),
    )
    fence_lo = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    fence_hi = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    with_whiskers = stats.withColumns(
        {
            "lower_whisker": F.array_min(F.filter("v", lambda x: x >= fence_lo)),
            "upper_whisker": F.array_max(F.filter("v", lambda x: x <= fence_hi)),
        }
    )
    return with_whiskers.select(
        *keys,
        "category",
        F.col("n").cast("int").alias("months"),
        F.element_at("v", 1).alias("min"),
        "q1",
        "median",
        "q3",
        F.element_at("v", -1).alias("max"),
        "lower_whisker",
        "upper_whisker",
        F.size(F.filter("v", lambda x: (x < F.col("lower_whisker")) | (x > F.col("upper_whisker")))).cast("int").alias("outliers"),
    )


def category_catalog(ledger: DataFrame, accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Sorted categories each account can show: configured, observed, fallbacks."""
    configured = accounts.select("account_id", "rule_set_id").join(
        rules.select("rule_set_id", "category"), "rule_set_id"
    ).select("account_id", "category")
    observed = ledger.select("account_id", "category")
    fallbacks = accounts.select(
        "account_id", F.explode(F.array(F.lit(UNKNOWN_INCOME), F.lit(UNKNOWN_PAYMENT))).alias("category")
    )
    names = configured.unionByName(observed).unionByName(fallbacks).distinct()
    names = names.join(accounts.select("account_id"), "account_id", "left_semi")
    w = Window.partitionBy("account_id").orderBy("category")
    return names.withColumn("position", F.row_number().over(w).cast("int"))


def uncategorized_parties(ledger: DataFrame) -> DataFrame:
    """Parties whose rows fell through to the Unknown fallbacks."""
    return (
        ledger.filter(F.col("category").isin(UNKNOWN_INCOME, UNKNOWN_PAYMENT))
        .groupBy("account_id", "payment_party")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount").cast(MONEY).alias("total"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def suggest_categories(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """For each uncategorised party, the category that most rows of its merchant carry in any account.

    ``merchants`` gives each party name its ``group_label``.  Ties go to the
    first category in code-point order; a merchant without any categorised
    row gets no suggestion.
    """
    known = ledger.filter(~F.col("category").isin("", UNKNOWN_INCOME, UNKNOWN_PAYMENT))
    merchant_of = merchants.select("payment_party", F.col("group_label").alias("merchant"))
    by_party = known.groupBy("payment_party", "category").agg(F.count(F.lit(1)).alias("n"))
    by_category = by_party.join(merchant_of, "payment_party").groupBy("merchant", "category").agg(F.sum("n").alias("n"))
    best = by_category.groupBy("merchant").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("suggestion"), F.max("n").alias("votes"), F.sum("n").alias("all_votes")
    )
    open_parties = uncategorized_parties(ledger).select("account_id", "payment_party")
    return (
        open_parties.join(merchant_of, "payment_party")
        .join(best, "merchant", "left")
        .select("account_id", "payment_party", "merchant", "suggestion", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("votes", "all_votes")])
    )
