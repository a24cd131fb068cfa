"""Statement export parsing, rejects and de-duplication."""

from __future__ import annotations

import calendar
import datetime as dt
import re
from decimal import Decimal

import pandas as pd

from tallybook.operators import statements as st
from tallybook.sources.tables import read_table

RULES = "rule_set_id long, position int, category string, rule string"

PROFILES = "profile_id long, bank_label string, date_format string, decimal_mark string, col_date string, col_party string, col_type string, col_description string, col_amount string, extra_columns array<string>"
LINES = "file_id long, line_no int, account_id long, cells array<string>, profile_id long, file_name string, header array<string>"

HEADER = ["Buchungstag", "Name Zahlungsbeteiligter", "Buchungstext", "Verwendungszweck", "Betrag", "Saldo"]


def _profiles(spark):
    return spark.createDataFrame(
        [(1, "bank", "%d.%m.%Y", ",", "Buchungstag", "Name Zahlungsbeteiligter", "Buchungstext", "Verwendungszweck", "Betrag", ["Saldo"])],
        PROFILES,
    )


def test_example_export(spark):
    # Invented export lines: salary, two bakery lines written two ways, and rent.
    cells = [
        ["03.01.2022", "Nordwerk AG", "Gutschrift", "GEHALT Januar", "2500,00", "2500,00"],
        ["5.1.2022", "Bäckerei Korn", "Karte", "", "-4,20", "2495,80"],
        ["05.01.2022", "Bäckerei Korn", "Karte", "", "-4,2", "2491,60"],
        ["01.03.2022", "NA", "Dauerauftrag", "Miete; März", "-800,00", "1691,60"],
    ]
    reordered = [HEADER[4], HEADER[0], HEADER[1], HEADER[2], HEADER[3]]
    lines = [(1, i + 1, 7, c, 1, "jan.csv", HEADER) for i, c in enumerate(cells)]
    lines += [
        (2, 1, 7, ["-1,00", "31.02.2022", "x", "y", "z"], 1, "feb.csv", reordered),
        (2, 2, 7, ["1.234,56", "01.02.2022", "x", "y", "z"], 1, "feb.csv", reordered),
        (2, 3, 7, ["-9,99", "02.02.2022", "Kiosk", "Karte", "Zeitung"], 1, "feb.csv", reordered),
        (2, 4, 7, ["-9,99", "03.02.2022\n", "x", "y", "z"], 1, "feb.csv", reordered),
        (2, 5, 7, ["-9,99\n", "03.02.2022", "x", "y", "z"], 1, "feb.csv", reordered),
        (3, 1, 7, ["03.01.2022", "Nordwerk AG", "Gutschrift", "GEHALT Januar", "2500,00"], 1, "old.txt", HEADER[:5]),
        (3, 2, 7, ["03.01.2022", "Nordwerk AG"], 1, "old.csv", HEADER[:5]),
    ]
    parsed = st.parse_lines(spark.createDataFrame(lines, LINES), _profiles(spark)).persist()
    reasons = {(r.file_id, r.line_no): r.reason for r in st.statement_rejects(parsed).collect()}
    assert reasons == {(2, 1): "bad_date", (2, 2): "bad_amount", (2, 4): "bad_date", (2, 5): "bad_amount", (3, 1): "file_name", (3, 2): "missing_cell"}
    accounts = spark.createDataFrame([(7, 1)], "account_id long, rule_set_id long")
    rules = spark.createDataFrame([(1, 1, "Salary", '{"description": ["gehalt"]}')], RULES)
    ledger = st.statement_ledger(parsed, accounts, rules).collect()
    jan_and_march = [r for r in ledger if r.date.month != 2]
    assert len(jan_and_march) == 3
    assert sum(r.amount for r in jan_and_march) == Decimal("1695.80")
    by_party = {r.payment_party: r for r in ledger}
    assert by_party["NA"].description == "Miete; März"
    assert by_party["Bäckerei Korn"].description == ""
    assert by_party["Nordwerk AG"].category == "Salary"
    assert by_party["Kiosk"].date == dt.date(2022, 2, 2)


def _model_reason(row, profile) -> str | None:
    """Plain-Python statement of the reject rules, for comparison."""
    if not row.file_name.endswith(".csv"):
        return "file_name"
    header = list(row.header)
    cells = list(row.cells)
    pos = {}
    for field, col in st.MAPPED.items():
        name = profile[col]
        if name not in header or header.index(name) >= len(cells):
            return "missing_cell"
        pos[field] = header.index(name)
    text = cells[pos["date"]]
    fmt = profile["date_format"]
    rx = "^" + "".join(
        {"%d": r"(?P<d>\d{1,2})", "%m": r"(?P<m>\d{1,2})", "%Y": r"(?P<Y>\d{4})", "%y": r"(?P<y>\d{2})"}.get(tok, re.escape(tok))
        for tok in re.findall(r"%.|.", fmt)
    ) + "$"
    m = re.match(rx, text, flags=re.ASCII)
    if not m:
        return "bad_date"
    year = int(m.group("Y")) if "Y" in m.groupdict() else 2000 + int(m.group("y"))
    month, day = int(m.group("m")), int(m.group("d"))
    if not (1 <= month <= 12 and year >= 1 and 1 <= day <= calendar.monthrange(year, month)[1]):
        return "bad_date"
    amount = cells[pos["amount"]].strip(" ")
    mark = re.escape(profile["decimal_mark"])
    if not re.match(r"^-?\d+(" + mark + r"\d{1,2})?$", amount, flags=re.ASCII):
        return "bad_amount"
    return None


def test_rejects_match_python_model(spark, odd_dir):
    lines = st.attach_files(read_table(spark, odd_dir, "statement_lines"), read_table(spark, odd_dir, "statement_files"))
    profiles = read_table(spark, odd_dir, "statement_profiles")
    got = {(r.file_id, r.line_no): r.reason for r in st.statement_rejects(st.parse_lines(lines, profiles)).collect()}
    prof = {r.profile_id: r.asDict() for r in profiles.collect()}
    want = {}
    for r in lines.collect():
        reason = _model_reason(r, prof[r.profile_id])
        if reason:
            want[(r.file_id, r.line_no)] = reason
    assert got == want
    assert len(set(want.values())) >= 3


def test_overlap_counts_add_up(spark, odd_dir):
    lines = st.attach_files(read_table(spark, odd_dir, "statement_lines"), read_table(spark, odd_dir, "statement_files"))
    parsed = st.parse_lines(lines, read_table(spark, odd_dir, "statement_profiles"))
    overlap = st.statement_overlap(parsed, read_table(spark, odd_dir, "statement_files")).toPandas()
    assert (overlap["lines"] == overlap["rejected"] + overlap["ledger_rows"] + overlap["duplicates"]).all()
    assert (overlap["duplicates"] >= 0).all()
    assert int(overlap["ledger_rows"].sum()) == st.accepted_lines(parsed).select(*st.LEDGER_KEY).distinct().count()
    assert isinstance(overlap, pd.DataFrame)


def test_coverage_gaps(spark):
    D = dt.date
    files = [
        (1, "a.csv", D(2024, 1, 10), D(2024, 3, 31)),
        (1, "nested.csv", D(2024, 2, 1), D(2024, 2, 10)),
        (1, "next day.csv", D(2024, 4, 1), D(2024, 4, 30)),
        (1, "later.csv", D(2024, 6, 1), D(2024, 12, 30)),
        (1, "reversed.csv", D(2024, 5, 30), D(2024, 5, 1)),
        (2, "refused.txt", D(2024, 11, 1), D(2024, 12, 31)),
        (3, "all.csv", D(2024, 12, 1), D(2025, 1, 31)),
        (4, "after.csv", D(2025, 1, 1), D(2025, 1, 31)),
    ]
    frame = spark.createDataFrame(files, "account_id long, file_name string, covers_from date, covers_to date")
    assert {tuple(r) for r in st.coverage_gaps(frame).collect()} == {
        (1, D(2024, 5, 1), D(2024, 5, 31), 31),
        (1, D(2024, 12, 31), D(2024, 12, 31), 1),
        (2, D(2024, 11, 1), D(2024, 12, 31), 61),
    }
