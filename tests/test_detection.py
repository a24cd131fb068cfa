"""Similarity join, components, series and regularity against plain models."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.operators import recurring as rec, similarity
from tallybook.operators.similarity import connected_components, similar_across, similar_groups, similar_pairs
from tallybook.plans import detection


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abü "
    rows = set()
    for group in range(6):
        for _ in range(25):
            n = rng.randint(0, 12)
            rows.add((group, "".join(rng.choice(alphabet) for _ in range(n))))
    k_of = {g: 1 + g % 4 for g in range(6)}
    df = spark.createDataFrame([(g, t, k_of[g]) for g, t in rows], "g int, text string, k int")
    got = {(r.g, r.a, r.b, r.distance) for r in similar_pairs(df, ["g"], "k").collect()}
    want = set()
    by_group: dict[int, list[str]] = {}
    for g, t in rows:
        by_group.setdefault(g, []).append(t)
    for g, texts in by_group.items():
        for a in texts:
            for b in texts:
                if a < b:
                    d = levenshtein(a, b)
                    if d <= k_of[g]:
                        want.add((g, a, b, d))
    assert got == want


def test_similar_pairs_long_strings(spark):
    rng = random.Random(3)
    base = "standing order reference 0001 for the flat"
    texts = {base}
    for _ in range(40):
        s = list(base)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(s))
            op = rng.choice("sid")
            if op == "s":
                s[pos] = rng.choice("xyz")
            elif op == "i":
                s.insert(pos, rng.choice("xyz"))
            else:
                del s[pos]
        texts.add("".join(s))
    df = spark.createDataFrame([(1, t) for t in texts], "g int, text string")
    got = {(r.a, r.b) for r in similar_pairs(df, ["g"], 3).collect()}
    want = {(a, b) for a in texts for b in texts if a < b and levenshtein(a, b) <= 3}
    assert got == want


def smallest_linked(texts, k):
    """The smallest string that each one reaches over strings within distance ``k``, by brute force."""
    label = {t: t for t in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and levenshtein(a, b) <= k]
    for _ in texts:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("pairs_each", [0, 1000])
def test_similar_groups_match_brute_force(spark, pairs_each, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_EACH", pairs_each)
    rng = random.Random(5)
    groups = {g: {"".join(rng.choice("abü ") for _ in range(rng.randint(0, 11))) for _ in range(40)} for g in range(4)}
    # Made-up payment texts of three kinds, which share long parts without being alike.
    groups[4] = {f"{kind} of the month, reference {rng.randrange(10 ** rng.randint(1, 3))}" for kind in ("rent for the flat", "fee for the gym", "rent for a garage") for _ in range(20)}
    k_of = {g: 1 + g % 4 for g in groups}
    df = spark.createDataFrame([(g, t, k_of[g]) for g, texts in groups.items() for t in texts], "g int, text string, k int")
    found = {(r.g, r.v): r.label for r in similar_groups(df, ["g"], "k").collect()}
    assert found == {(g, t): label for g, texts in groups.items() for t, label in smallest_linked(texts, k_of[g]).items()}


def test_small_groups_are_settled_without_graph_rounds(spark, monkeypatch):
    monkeypatch.setattr(similarity, "connected_components", None)
    rng = random.Random(13)
    groups = {g: {"".join(rng.choice("abü ") for _ in range(rng.randint(0, 14))) for _ in range(size)} for g, size in enumerate((1, 2, 40, 150))}
    df = spark.createDataFrame([(g, t, len(t) + 1) for g, texts in groups.items() for t in texts], "g int, text string, w int")
    want = set()
    for g, texts in groups.items():
        label = smallest_linked(texts, 2)
        sizes = Counter()
        for t in texts:
            sizes[label[t]] += len(t) + 1
        want |= {(g, t, label[t], sizes[label[t]]) for t in texts}
    assert {tuple(r) for r in similar_groups(df, ["g"], 2, weight="w").collect()} == want


def test_similar_strings_are_linked_without_all_pairs(spark, monkeypatch):
    compared = []
    verified = similarity._verified
    monkeypatch.setattr(similarity, "_verified", lambda base, ids, keys: compared.append(ids.count()) or verified(base, ids, keys))
    texts = [f"monthly fee, reference {i:03}, thank you" for i in range(400)]
    groups = similar_groups(spark.createDataFrame([(t,) for t in texts], "text string"), [], 3)
    assert {r.label for r in groups.collect()} == {texts[0]}
    assert sum(compared) <= 30 * len(texts)  # all pairs would be 79,800


def test_strings_apart_that_share_long_parts_are_not_all_compared(spark, monkeypatch):
    compared = []
    verified = similarity._verified
    monkeypatch.setattr(similarity, "_verified", lambda base, pairs, keys: compared.append(pairs.count()) or verified(base, pairs, keys))
    rng = random.Random(3)
    # Made-up order numbers, some of which differ in two digits only.
    numbers = {f"{rng.randrange(10**8):08}" for _ in range(400)}
    numbers |= {n[:2] + "7" + n[3:6] + "1" + n[7:] for n in list(numbers)[:40]}
    texts = {f"Order {n}" for n in numbers}
    groups = similar_groups(spark.createDataFrame([(t,) for t in texts], "text string"), [], 2)
    assert {r.v: r.label for r in groups.collect()} == smallest_linked(texts, 2)
    assert sum(compared) <= 60 * len(texts)  # all pairs would be some 96,000


def test_similar_across_match_brute_force(spark):
    rng = random.Random(9)
    sides = [{(g, "".join(rng.choice("abü") for _ in range(rng.randint(0, 9)))) for g in range(3) for _ in range(30)} for _ in range(2)]
    texts, others = (spark.createDataFrame(list(side), "g int, text string") for side in sides)
    found = similar_across(texts, others, ["g"], 3).collect()
    assert {tuple(r) for r in found} == {(g, a, b, d) for g, a in sides[0] for h, b in sides[1] if g == h and (d := levenshtein(a, b)) <= 3}
    assert len(found) == len(set(found))


def test_components_match_union_find(spark):
    rng = random.Random(11)
    vertices = [f"v{i:02d}" for i in range(40)]
    edges = {tuple(sorted(rng.sample(vertices, 2))) for _ in range(30)}
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for v in vertices}
    vdf = spark.createDataFrame([(1, v) for v in vertices], "g int, v string")
    edf = spark.createDataFrame([(1, a, b) for a, b in edges], "g int, a string, b string")
    got = {r.v: r.label for r in connected_components(vdf, edf, ["g"]).collect()}
    assert got == want


LEDGER = "account_id long, posting_id long, date date, payment_party string, amount decimal(18,2), description string, category string"


def test_party_groups_need_three_names(spark):
    # Made-up spellings of one payee.
    rows = [(1, i, dt.date(2022, 1, i + 1), p, Decimal("-1"), "d", "c") for i, p in enumerate(["acme ltd", "acme ltd."])]
    two = spark.createDataFrame(rows, LEDGER)
    assert {r.group_size for r in rec.cluster_parties(two).collect()} == {1}
    three = two.unionByName(spark.createDataFrame([(1, 9, dt.date(2022, 2, 1), "acme lt", Decimal("-1"), "d", "c")], LEDGER))
    groups = {r.payment_party: (r.group_label, r.group_size) for r in rec.cluster_parties(three).collect()}
    assert set(groups.values()) == {("acme lt", 3)}


def test_series_need_three_rows(spark):
    rows = [(1, i, dt.date(2022, 1, 1 + i), "shop", Decimal("-1"), "weekly box", "c") for i in range(3)]
    rows += [(1, 10 + i, dt.date(2022, 3, 1 + i), "shop", Decimal("-1"), "one off thing", "c") for i in range(2)]
    ledger = spark.createDataFrame(rows, LEDGER)
    grouped = rec.attach_party_group(ledger, rec.cluster_parties(ledger))
    series = {r.posting_id: r.series for r in rec.cluster_descriptions(grouped).collect()}
    assert {series[i] for i in range(3)} == {"weekly box"}
    assert series[10] is None and series[11] is None


def _series_from_gaps(spark, gaps_by_series):
    rows = []
    pid = 0
    for s, gaps in enumerate(gaps_by_series):
        day = dt.date(2022, 1, 1)
        for g in [None, *gaps]:
            if g is not None:
                day += dt.timedelta(days=g)
            pid += 1
            rows.append((1, pid, day, f"g{s}", f"s{s}"))
    return spark.createDataFrame(rows, "account_id long, posting_id long, date date, party_group string, series string")


CASES = [
    ([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30], 5, True, 1, 0),
    ([31, 28], 0, True, 1, 0),
    ([7, 7, 21, 7, 7, 7], 0, False, None, None),
    ([7, 7, 21, 7, 7, 7, 7], 1, True, 0, 7),
    ([10, 14, 18], 0, True, 0, 14),
    ([24, 25], 0, True, 0, 24),
    ([75, 75, 75], 0, True, 2, 0),
    ([3, 40, 11, 90], 0, False, None, None),
    ([0, 0, 0], 0, False, None, None),
]


def test_gap_verdicts(spark):
    series = _series_from_gaps(spark, [c[0] for c in CASES])
    verdicts = {r.series: r for r in rec.regular_series(rec.score_gaps(rec.gap_counts(series))).collect()}
    for s, (gap_list, outliers, regular, months, days) in enumerate(CASES):
        v = verdicts[f"s{s}"]
        assert v.samples == len(gap_list) + 1
        assert (v.outliers, v.regular, v.interval_months, v.interval_days) == (outliers, regular, months, days), gap_list
    assert round(verdicts["s2"].gap_std, 3) == 5.715
    assert round(verdicts["s7"].gap_std, 3) == 39.353
    assert verdicts["s4"].gap_std == 4.0


BUSY = [(i * i) % 23 if i % 7 == 0 else 0 for i in range(150)]  # many payments a day


@pytest.mark.parametrize("gaps_list", [CASES[0][0], [0] * 9 + [3], BUSY, [0, 1, 2, 3, 50, 51]])
def test_lof_scores_match_formula(spark, gaps_list):
    series = _series_from_gaps(spark, [gaps_list])
    gaps = rec.payment_gaps(series, ["posting_id"])
    in_order = [r.gap_days for r in gaps.orderBy("posting_id").collect()]
    assert in_order == [None, *gaps_list]
    assert {r.gap_days: r.n for r in rec.gap_counts(series).collect()} == Counter(in_order)
    scored = rec.gap_outliers(gaps)
    got = sorted((r.gap_days, round(r.lof, 6)) for r in scored.collect() if r.gap_days is not None)

    pts = list(range(len(gaps_list)))
    val = dict(zip(pts, gaps_list))

    def neighbours(p):
        others = sorted((abs(val[o] - val[p]), val[o], o) for o in pts if o != p)
        return others[:5]

    kdist = {p: neighbours(p)[-1][0] for p in pts}
    lrd = {p: 1 / (sum(max(kdist[o], d) for d, _, o in neighbours(p)) / 5 + 1e-10) for p in pts}
    lof = {p: sum(lrd[o] for _, _, o in neighbours(p)) / 5 / lrd[p] for p in pts}
    want = sorted((val[p], round(lof[p], 6)) for p in pts)
    assert got == want


def test_detected_schedule_fields(spark):
    # A made-up monthly gym membership.
    rows = []
    amounts = ["-10.00", "-10.01", "-10.02", "-10.03"]
    for i, a in enumerate(amounts):
        rows.append((1, 100 + i, dt.date(2022, 1 + i, 3), "gym", Decimal(a), f"membership {i}", "Fitness"))
    ledger = spark.createDataFrame(rows, LEDGER)
    detected = rec.detect_recurring(ledger, ["posting_id"]).collect()
    assert len(detected) == 1
    d = detected[0]
    assert d.first_date == dt.date(2022, 1, 3)
    assert d.amount == Decimal("-10.02")  # median -10.015 rounds half to even
    assert (d.interval_months, d.interval_days, d.samples, d.outliers) == (1, 0, 4, 0)
    assert d.last_description == "membership 3"
    note = rec.describe_detected(spark.createDataFrame([d])).first()
    assert note.frequency == "every 1 months starting from 2022-01-03"
    assert note.note.startswith("Stddev of interval is +/- ")
    assert note.note.endswith("Last transaction description:\nmembership 3[...]")


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds = []
    settled = similarity._is_settled
    monkeypatch.setattr(similarity, "_is_settled", lambda *args: rounds.append(1) or settled(*args))
    chain = spark.createDataFrame([(f"n{i:04}", f"n{i + 1:04}") for i in range(999)], "a string, b string")
    names = spark.createDataFrame([(f"n{i:04}",) for i in range(1000)] + [("other",)], "v string")
    labels = {r.v: r.label for r in connected_components(names, chain, []).collect()}
    assert set(labels.values()) == {"n0000", "other"} and len(labels) == 1001
    assert len(rounds) <= 12


def test_similar_groups_reads_its_strings_only_to_count_them(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([(i % 2, f"name {i}") for i in range(20)], "g int, text string")
    assert similar_groups(texts.mapInArrow(watched, "g int, text string"), ["g"], 1).count() == 20
    assert 20 <= rows_read.value <= 40


@pytest.mark.parametrize("query", ["payment_gaps", "gap_outliers", "regular_series", "recurring_price_changes"])
def test_series_are_found_without_the_columns_they_do_not_need(spark, monkeypatch, query):
    rows = [(1, i, dt.date(2024, 1 + i, 1), "Gym", "Membership", Decimal(-20 - i // 3)) for i in range(6)]
    ledger = spark.createDataFrame(rows, "account_id long, posting_id long, date date, payment_party string, description string, amount decimal(18,2)")
    costly = ledger.withColumn("category", F.when(F.col("posting_id") >= 0, F.raise_error(F.lit("categories are not needed"))).cast("string"))
    monkeypatch.setattr(detection, "feed_ledger", lambda spark, base_dir: costly)
    expected = {"payment_gaps": 6, "gap_outliers": 6, "regular_series": 1, "recurring_price_changes": 1}
    assert len(getattr(detection, query)(spark, "").collect()) == expected[query]


def test_party_groups_of_two_rows_are_not_compared(spark, monkeypatch):
    compared = []
    grouping = rec.similar_groups
    monkeypatch.setattr(rec, "similar_groups", lambda texts, *args: compared.extend(texts.collect()) or grouping(texts, *args))
    rows = [(1, i, "gym" if i < 3 else f"shop {i // 2}", f"bill {i}") for i in range(13)] + [(1, 13, "gym", "something else")]
    grouped = spark.createDataFrame(rows, "account_id long, posting_id long, party_group string, description string")
    series = {r.posting_id: r.series for r in rec.cluster_descriptions(grouped).collect()}
    assert {r.party_group for r in compared} == {"gym"}
    assert series == {i: "bill 0" if i < 3 else None for i in range(14)}


def test_series_are_found_without_writing_other_rows(spark):
    rows = [(1, i, dt.date(2024, 1 + i, 1), "Gym", Decimal(-20), "Membership" if i < 4 else f"Locker for {'x' * 9 * i}", "Sport") for i in range(6)]
    series_rows, _ = rec.find_series(spark.createDataFrame(rows, LEDGER))
    assert {r.posting_id for r in series_rows.collect()} == {0, 1, 2, 3}


def test_small_groups_are_dealt_to_all_tasks(spark):
    texts = spark.createDataFrame([(g, f"text {i}") for g in range(40) for i in range(3)], "g int, text string")
    groups = similar_groups(texts, ["g"], 1)
    assert groups.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_gaps_are_scored_without_sorting_them_by_row(spark):
    counts = spark.createDataFrame([(1, "a", "s", g, 1) for g in (None, 30, 31, 29, 28, 32, 33, 90)], "account_id long, party_group string, series string, gap_days int, n long")
    scored = rec.score_gaps(counts)
    assert "Window" not in scored._jdf.queryExecution().toString()
    assert {r.gap_days for r in scored.collect() if r.outlier} == {90}
    assert all(r.lof is None for r in rec.score_gaps(counts.filter("gap_days <= 32 OR gap_days IS NULL")).collect())
