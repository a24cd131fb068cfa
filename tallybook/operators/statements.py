"""Bank statement exports: parse raw lines into a typed, de-duplicated ledger.

Each export file has its own header row; a bank's profile names the five
mapped headers (date, payment party, transfer type, description, amount),
its ``strptime`` date format and its decimal mark.  A line's cells are
picked by the position of each mapped header in its file's header, so
files with differently ordered columns read correctly.

Profiles are turned into parse parameters (an anchored date regex, the
group of day, month and year, an amount regex) by Spark itself, and joined
to the lines on ``profile_id``; the small profile table is broadcast by
adaptive execution.  The expression size does not grow with the number of
banks, and lines of one file share one compiled pattern.
"""

from __future__ import annotations

import datetime
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.columns import MONEY
from tallybook.functions.dates import month_start
from tallybook.operators.categorize import categorize

MAPPED = {
    "date": "col_date",
    "payment_party": "col_party",
    "type_of_transfer": "col_type",
    "description": "col_description",
    "amount": "col_amount",
}

LEDGER_KEY = ["account_id", "date", "payment_party", "type_of_transfer", "description", "amount"]

# strptime directives understood in bank date formats and the digits each takes:
# %d day and %m month (one or two digits), %Y year (four), %y year in 2000-2099 (two).
DATE_DIRECTIVES = {"%d": r"(\d{1,2})", "%m": r"(\d{1,2})", "%Y": r"(\d{4})", "%y": r"(\d{2})"}


def profile_parameters(profiles: DataFrame) -> DataFrame:
    """Per profile: the date regex, the group of each date field, the year
    offset for two-digit years and the amount regex.

    A format with another directive, or without day, month and year, fails
    the job with a clear error.
    """
    fmt = F.col("date_format")
    escaped = F.regexp_replace(fmt, r"([^A-Za-z0-9%])", r"\\$1")
    regex = escaped
    for directive, digits in DATE_DIRECTIVES.items():
        regex = F.replace(regex, F.lit(directive), F.lit(digits))
    pos_d, pos_m = F.instr(fmt, "%d"), F.instr(fmt, "%m")
    pos_y = F.greatest(F.instr(fmt, "%Y"), F.instr(fmt, "%y"))

    def group(pos: Column) -> Column:
        return (F.lit(1) + (pos_d < pos).cast("int") + (pos_m < pos).cast("int") + (pos_y < pos).cast("int")).cast("int")

    unsupported = F.regexp_replace(fmt, "%[dmYy]", "").contains("%") | (pos_d == 0) | (pos_m == 0) | (pos_y == 0)
    date_regex = F.when(
        unsupported, F.raise_error(F.concat(F.lit("unsupported date format: "), fmt))
    ).otherwise(F.concat(F.lit("^"), regex, F.lit(r"\z")))
    amount_regex = F.concat(F.lit(r"^-?\d+(\Q"), F.col("decimal_mark"), F.lit(r"\E\d{1,2})?\z"))
    return profiles.select(
        "profile_id",
        *[F.col(c) for c in MAPPED.values()],
        "decimal_mark",
        date_regex.alias("_date_regex"),
        group(pos_d).alias("_day_group"),
        group(pos_m).alias("_month_group"),
        group(pos_y).alias("_year_group"),
        F.when(F.instr(fmt, "%y") > 0, F.lit(2000)).otherwise(F.lit(0)).alias("_year_offset"),
        amount_regex.alias("_amount_regex"),
    )


def _pick(group: str, parts: list[str]) -> Column:
    g = F.col(group)
    return F.when(g == 1, F.col(parts[0])).when(g == 2, F.col(parts[1])).otherwise(F.col(parts[2]))


def parse_lines(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds the parsed fields and a ``reason`` (null when the line is accepted).

    ``lines`` carries ``cells`` and its file's ``file_name``, ``header`` and
    ``profile_id``.  Reasons, first that applies: 'file_name' (not '.csv'),
    'missing_cell', 'bad_date' (the untrimmed cell does not match the
    profile's format or is no calendar date), 'bad_amount' (the trimmed cell
    is not an optional minus, digits and optionally the decimal mark with one
    or two digits).  The parse runs in small named steps so no expression is
    repeated.
    """
    with_profile = lines.join(profile_parameters(profiles), "profile_id")
    positions = with_profile.withColumns(
        {f"_pos_{f}": F.array_position(F.col("header"), F.col(c)).cast("int") for f, c in MAPPED.items()}
    )
    missing = F.lit(False)
    for f in MAPPED:
        pos = F.col(f"_pos_{f}")
        missing = missing | (pos < 1) | (pos > F.size("cells"))
    cells = positions.withColumns(
        {f"_cell_{f}": F.coalesce(F.try_element_at("cells", F.col(f"_pos_{f}")), F.lit("")) for f in MAPPED}
        | {"_missing": missing}
    )
    raw_date = F.col("_cell_date")
    # The regex work is wrapped in a one-row generator: filters on the parse
    # result (rejects, accepted lines) cannot be pushed below it and re-inline
    # these expressions, so each line's cells are matched exactly once.
    matched = F.struct(
        F.regexp_like(raw_date, F.col("_date_regex")).alias("_shaped"),
        F.call_function("regexp_extract", raw_date, F.col("_date_regex"), F.lit(1)).alias("_g1"),
        F.call_function("regexp_extract", raw_date, F.col("_date_regex"), F.lit(2)).alias("_g2"),
        F.call_function("regexp_extract", raw_date, F.col("_date_regex"), F.lit(3)).alias("_g3"),
        F.trim(F.col("_cell_amount")).alias("_amount_trim"),
    )
    groups = cells.select("*", F.inline(F.array(matched)))
    parts = ["_g1", "_g2", "_g3"]
    pieces = groups.withColumns(
        {
            "_y": _pick("_year_group", parts).try_cast("int") + F.col("_year_offset"),
            "_m": _pick("_month_group", parts).try_cast("int"),
            "_d": _pick("_day_group", parts).try_cast("int"),
            "_amount_ok": F.regexp_like(F.col("_amount_trim"), F.col("_amount_regex")),
        }
    )
    checks = pieces.withColumn(
        "_month_ok",
        F.coalesce(F.col("_shaped") & (F.col("_y") >= 1) & (F.col("_m") >= 1) & (F.col("_m") <= 12), F.lit(False)),
    )
    # make_date only sees a real month; the day is then checked against that month's length.
    with_len = checks.withColumn(
        "_month_len", F.when(F.col("_month_ok"), F.dayofmonth(F.last_day(F.make_date("_y", "_m", F.lit(1)))))
    )
    valid_date = F.col("_month_ok") & (F.col("_d") >= 1) & (F.col("_d") <= F.col("_month_len"))
    amount_text = F.replace(F.col("_amount_trim"), F.col("decimal_mark"), F.lit("."))
    parsed = with_len.withColumns(
        {
            "date": F.when(valid_date, F.make_date("_y", "_m", "_d")),
            "amount": F.when(F.col("_amount_ok"), amount_text.try_cast(MONEY)),
            "payment_party": F.col("_cell_payment_party"),
            "type_of_transfer": F.col("_cell_type_of_transfer"),
            "description": F.col("_cell_description"),
        }
    )
    reason = (
        F.when(~F.col("file_name").endswith(".csv"), F.lit("file_name"))
        .when(F.col("_missing"), F.lit("missing_cell"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
    )
    helpers = [c for c in parsed.columns if c.startswith("_")] + list(MAPPED.values()) + ["decimal_mark"]
    return parsed.withColumn("reason", reason).drop(*helpers)


def attach_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Gives each line its file's name, header and profile."""
    return lines.join(files.select("file_id", "profile_id", "file_name", "header"), "file_id")


def statement_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "account_id", "reason")


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("file_id", "line_no", *LEDGER_KEY)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Every line with its values, or with the reason for which it is rejected."""
    values = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in LEDGER_KEY[1:]]
    return parsed.select("file_id", "line_no", "account_id", *values, "reason")


def statement_ledger(parsed: DataFrame, accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """One categorised row per distinct accepted (account, date, party, type,
    description, amount); identical lines of overlapping exports count once."""
    distinct = accepted_lines(parsed).select(*LEDGER_KEY).distinct()
    with_sets = distinct.join(accounts.select("account_id", "rule_set_id"), "account_id", "left")
    return categorize(with_sets, rules).select(*LEDGER_KEY, F.col("category"))


def with_booking_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("booking_month", month_start(F.col("date")))


def upload_date_bounds(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted line count and booking date range of every '.csv' file."""
    per_file = parsed.filter(F.col("reason").isNull()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    csv_files = files.filter(F.col("file_name").endswith(".csv")).select("file_id", "account_id")
    return csv_files.join(per_file, "file_id", "left").select(
        "file_id",
        "account_id",
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        "first_date",
        "last_date",
    )


def statement_overlap(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per account: files, lines, rejected lines, ledger rows and duplicates.

    One pass over the parsed lines: they are first counted per account,
    acceptance and parsed ledger key (partial aggregation before the
    shuffle), then folded per account, where each accepted key is one
    ledger row.
    """
    accepted = F.col("reason").isNull()
    per_key = parsed.groupBy("account_id", accepted.alias("_ok"), *LEDGER_KEY[1:]).agg(F.count(F.lit(1)).alias("_n"))
    ok = F.col("_ok")
    per_account = per_key.groupBy("account_id").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(~ok, F.col("_n")).otherwise(0)).alias("rejected"),
        F.count_if(ok).alias("ledger_rows"),
        F.min(F.when(ok, F.col("date"))).alias("first_date"),
        F.max(F.when(ok, F.col("date"))).alias("last_date"),
    )
    per_file = files.groupBy("account_id").agg(F.count(F.lit(1)).alias("files"))
    out = per_file.join(per_account, "account_id", "left")
    lines = F.coalesce("lines", F.lit(0))
    rejected = F.coalesce("rejected", F.lit(0))
    rows = F.coalesce("ledger_rows", F.lit(0))
    return out.select(
        "account_id",
        F.col("files").cast("long").alias("files"),
        lines.cast("long").alias("lines"),
        rejected.cast("long").alias("rejected"),
        rows.cast("long").alias("ledger_rows"),
        (lines - rejected - rows).cast("long").alias("duplicates"),
        "first_date",
        "last_date",
    )


def monthly_category_net(ledger: DataFrame) -> DataFrame:
    return (
        ledger.withColumn("month", month_start(F.col("date")))
        .groupBy("account_id", "month", "category")
        .agg(F.sum("amount").cast(MONEY).alias("net"))
    )


def coverage_gaps(files: DataFrame, span_end: datetime.date = datetime.date(2024, 12, 31)) -> DataFrame:
    """Stretches of days that none of an account's accepted files covers.

    Looks at the days from the account's first file to ``span_end``.  Files
    that end before they start are ignored; files not named ``.csv`` are
    refused on upload and cover nothing, but do mark the account's start.
    The window runs over an account's files, not over its rows.
    """
    usable = files.filter(F.col("covers_from") <= F.least("covers_to", F.lit(span_end)))
    starts = usable.groupBy("account_id").agg(F.min("covers_from").alias("start"))
    # The day before the first and the day after the last count as covered, so that gaps at both ends are found.
    days = F.explode(F.array(F.date_sub("start", 1), F.date_add(F.lit(span_end), 1))).alias("covers_from")
    ends = starts.select("account_id", days).withColumn("covers_to", F.col("covers_from"))
    covered = usable.filter(F.col("file_name").endswith(".csv")).select("account_id", "covers_from", "covers_to").unionByName(ends)
    before = Window.partitionBy("account_id").orderBy("covers_from", "covers_to").rowsBetween(Window.unboundedPreceding, -1)
    gap_from = F.date_add(F.max("covers_to").over(before), 1)
    gaps = covered.select("account_id", gap_from.alias("gap_from"), F.date_sub("covers_from", 1).alias("gap_to"))
    return gaps.filter(F.col("gap_from") <= F.col("gap_to")).withColumn("days", F.datediff("gap_to", "gap_from") + 1)
