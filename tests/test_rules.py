"""Keyword rule semantics, validation and categorisation."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybook.functions.rule_tree import matches, problems
from tallybook.operators.categorize import categorize, rule_hits, rule_sets, with_lowered_fields, lowered_fields
from tallybook.functions.rule_tree import compile_rule
from tallybook.operators.rule_checks import validate_rule_set

RULES = "rule_set_id long, position int, category string, rule string"

RECORD = {"payment_party": "Corner Shop", "description": "Fuel and snacks", "type_of_transfer": "Card"}

CASES = [
    ({"description": ["FUEL"]}, True),
    ({"payment_party": ["hop"]}, True),
    ({"description": ["f.el"]}, False),
    ({"payment_party": ["bank"], "description": ["fuel"]}, True),
    ({"and": {"payment_party": ["bank"], "description": ["fuel"]}}, False),
    ({"and": {"description": ["fuel"], "or": {"payment_party": ["bank", "shop"]}}}, True),
    ({"or": {"payment_party": ["bank"]}, "description": ["fuel"]}, False),
    ({"description": []}, False),
    ({"or": {}}, False),
    ({"description": [""]}, True),
    ({"and": {}}, True),
    ({"payee": ["shop"]}, False),
    ({"amount": ["10"]}, False),
    ({"or": {"payment_party": "shop"}}, False),
    ({"and": [{"payment_party": ["shop"]}]}, False),
]


def _eval_on_record(spark, rules: list[str]) -> list[bool]:
    df = spark.createDataFrame([RECORD])
    work = with_lowered_fields(df)
    fields = lowered_fields()
    row = work.select(*[compile_rule(r, fields).alias(f"r{i}") for i, r in enumerate(rules)]).first()
    return [row[f"r{i}"] for i in range(len(rules))]


def test_rule_cases_in_spark(spark):
    rules = [json.dumps(rule) for rule, _ in CASES]
    assert _eval_on_record(spark, rules) == [expected for _, expected in CASES]


def test_rule_cases_in_a_table(spark):
    rules = spark.createDataFrame([(1, i, "x", json.dumps(rule)) for i, (rule, _) in enumerate(CASES)] + [(2, 0, "x", "{}"), (1, 99, "x", None)], RULES)
    rows = spark.createDataFrame([RECORD, RECORD]).withColumn("rule_set_id", F.lit(1))
    hits = {(r.rule_set_id, r.position): (r.matched, r.won) for r in rule_hits(rows, rules).collect()}
    assert hits == {(1, i): (2 * holds, 2 * (i == 0)) for i, (_, holds) in enumerate(CASES)} | {(2, 0): (0, 0), (1, 99): (0, 0)}


def test_only_rules_with_and_need_their_tree(spark):
    rules = [{"payment_party": ["a"], "description": ["b"]}, {"or": {"description": ["b"], "and": {"payment_party": ["a"]}}}, {"or": {}}, {"and": {}}]
    table = spark.createDataFrame([(1, i, "x", json.dumps(rule)) for i, rule in enumerate(rules)], RULES)
    assert [rule.any_field for rule in rule_sets(table).first()["_rules"]] == [True, False, True, False]


def test_rule_tables_have_no_size_limit(spark):
    numbers = spark.range(50_000).withColumn("name", F.concat(F.lit("party "), "id", F.lit(".")))
    rule = F.to_json(F.struct(F.array("name").alias("payment_party")))
    rules = numbers.select(F.lit(1).cast("long").alias("rule_set_id"), F.col("id").cast("int").alias("position"), F.col("name").alias("category"), rule.alias("rule"))
    parties = spark.createDataFrame([(f"PARTY {i}.", "", "", 1, -1) for i in (0, 31_234, 49_999, 50_000)], "payment_party string, description string, type_of_transfer string, rule_set_id long, amount int")
    assert {r.payment_party: r.category for r in categorize(parties, rules).collect()} == {
        "PARTY 0.": "party 0.", "PARTY 31234.": "party 31234.", "PARTY 49999.": "party 49999.", "PARTY 50000.": "Unknown Payment"
    }


def test_rule_cases_in_python():
    for rule, expected in CASES:
        assert matches(json.dumps(rule), RECORD) is expected, rule


def test_unicode_lower_case(spark):
    df = spark.createDataFrame(
        [("GEMÜSEKISTE Süd", None, "x")], "payment_party string, description string, type_of_transfer string"
    )
    rule = json.dumps({"payment_party": ["gemüsekiste"]})
    assert with_lowered_fields(df).select(compile_rule(rule, lowered_fields())).first()[0] is True


def test_problems_of_odd_rules():
    assert problems('{"payee": ["a"]}') == ["unknown_field"]
    assert problems('{"and": [{"payment_party": ["a"]}]}') == ["not_an_object"]
    assert problems('{"or": {"payment_party": "a"}}') == ["not_a_list"]
    assert problems('{"and": {"description": ["rent"]}, "payment_party": ["x"]}') == ["hidden_sibling"]
    assert problems('{"or": {"payment_party": ["a"]}, "description": ["pos"]}') == ["hidden_sibling"]
    assert problems('{"and": {"type_of_transfer": ["card"], "description": [""]}}') == ["always_matches"]
    assert problems('{"or": {}}') == ["never_matches"]
    assert problems('{"and": {}}') == ["always_matches"]
    assert problems('{"description": []}') == ["never_matches"]
    assert problems("not json") == ["bad_json"]
    assert problems('["a"]') == ["bad_json"]
    assert problems('{"payment_party": ["UPPER"]}') == []


def test_validate_rule_set_table(spark):
    rows = [(3, 1, "Phone", '{"payee": ["x"]}'), (3, 2, "Fine", '{"description": ["a"]}'), (3, 3, "Odd", '{"or": {}, "description": [""]}')]
    rules = spark.createDataFrame(rows, "rule_set_id long, position int, category string, rule string")
    got = sorted(tuple(r) for r in validate_rule_set(rules).collect())
    assert got == [
        (3, 1, "Phone", "unknown_field", True),
        (3, 3, "Odd", "always_matches", False),
        (3, 3, "Odd", "hidden_sibling", False),
        (3, 3, "Odd", "never_matches", False),
    ]


def test_first_match_wins_and_fallbacks(spark):
    rules = [
        (1, 1, "Fuel", '{"description": ["fuel"]}'),
        (1, 2, "Shop", '{"payment_party": ["shop"]}'),
        (2, 1, "Other", '{"payment_party": ["shop"]}'),
    ]
    rows = [
        (1, "Corner Shop", "Fuel", "Card", 1, -10.0, None),
        (2, "Corner Shop", "snacks", "Card", 1, -10.0, None),
        (3, "Nobody", "x", "Card", 1, 5.0, None),
        (4, "Nobody", "x", "Card", 1, 0.0, None),
        (5, "Nobody", "x", "Card", 1, -5.0, None),
        (6, "Corner Shop", "Fuel", "Card", 2, -1.0, None),
        (7, "Corner Shop", "Fuel", "Card", 1, -1.0, ""),
        (8, "Corner Shop", "Fuel", "Card", 1, -1.0, "Bank label"),
    ]
    df = spark.createDataFrame(
        rows, "id int, payment_party string, description string, type_of_transfer string, rule_set_id long, amount double, bank string"
    )
    got = dict(categorize(df, spark.createDataFrame(rules, RULES), keep_existing="bank").select("id", "category").collect())
    assert got == {
        1: "Fuel",
        2: "Shop",
        3: "Unknown Income",
        4: "Unknown Payment",
        5: "Unknown Payment",
        6: "Other",
        7: "",
        8: "Bank label",
    }


# Random rule trees and records, made up for the test.
KEYWORDS = st.sampled_from(["", "a", "ab", "Shop", "fuel", "ü", "x y"])
TEXT = st.sampled_from(["", "Corner Shop", "fuel AB", "Ü", "x y z", "nothing"])
FIELDS = st.sampled_from(["payment_party", "description", "type_of_transfer"])


def _trees(depth: int):
    keywords = st.lists(KEYWORDS, max_size=3)
    if depth == 0:
        return st.dictionaries(FIELDS, keywords, max_size=2)
    sub = _trees(depth - 1)
    return st.fixed_dictionaries(
        {},
        optional={"payment_party": keywords, "description": keywords, "type_of_transfer": keywords, "and": sub, "or": sub},
    )


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_trees(2), TEXT, TEXT, TEXT), min_size=5, max_size=5))
def test_compiled_rules_agree_with_python(spark, cases):
    records = [{"payment_party": p, "description": d, "type_of_transfer": t} for _, p, d, t in cases]
    df = spark.createDataFrame(records)
    work = with_lowered_fields(df)
    fields = lowered_fields()
    cols = [compile_rule(json.dumps(rule), fields).alias(f"r{i}") for i, (rule, *_rest) in enumerate(cases)]
    rows = work.select(*cols).collect()
    for j, record in enumerate(records):
        for i, (rule, *_rest) in enumerate(cases):
            assert rows[j][f"r{i}"] == matches(json.dumps(rule), record)


def test_deeply_nested_rules_are_unreadable_and_stop_no_other_rule(spark):
    def nested(depth):
        return '{"or": ' * depth + '{"payment_party": ["shop"]}' + "}" * depth

    rules = [(1, i, f"c{i}", nested(depth)) for i, depth in enumerate((100_000, 3000, 100, 90, 1))]
    assert [problems(r[3]) for r in rules] == [["bad_json"]] * 3 + [[], []]
    rows = spark.createDataFrame([(1, "a shop", "", "", -1)], "rule_set_id long, payment_party string, description string, type_of_transfer string, amount int")
    labelled = categorize(rows, spark.createDataFrame(rules, "rule_set_id long, position int, category string, rule string"))
    assert labelled.first().category == "c3"
