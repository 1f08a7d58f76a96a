"""Typing and validation edge cases: bounds, rounding, padding, CR handling and rule order."""

from decimal import Decimal

import pytest

from memberstar.operators.validate import typed_columns, validate

# Made-up member fields for the test, deliberately dirty variants included; none describes a real person.
BASE = {"age": "30", "sex": "male", "bmi": "25.5", "children": "1", "smoker": "no", "region": "northeast",
        "charges": "1000.00"}
FIELDS = ("age", "sex", "bmi", "children", "smoker", "region", "charges")
NULL = object()

CASES = [
    ({}, None),
    ({"age": "0", "bmi": "10", "children": "0", "charges": "0"}, None),
    ({"age": "120", "bmi": "80", "children": "20"}, None),
    ({"sex": " FeMale ", "smoker": "YES", "region": " SouthWest"}, None),
    ({"charges": "1234.565 \r"}, None),
    ({"age": "1\r9"}, None),
    ({"bmi": "9.995"}, None),
    ({"bmi": "80.004"}, None),
    ({"charges": "-0.004"}, None),
    ({"age": "19.0"}, "age not numeric"),
    ({"age": NULL}, "age not numeric"),
    ({"age": "  "}, "age not numeric"),
    ({"age": "121"}, "age out of range"),
    ({"age": "-1"}, "age out of range"),
    ({"sex": "m"}, "invalid sex"),
    ({"sex": "male\r"}, "invalid sex"),
    ({"bmi": "1000"}, "bmi not numeric"),
    ({"bmi": "80.005"}, "bmi out of range"),
    ({"children": "two"}, "children not numeric"),
    ({"children": "21"}, "children out of range"),
    ({"smoker": "y"}, "invalid smoker"),
    ({"region": "central"}, "invalid region"),
    ({"charges": "1e3"}, "charges not numeric"),
    ({"charges": "10000000000"}, "charges not numeric"),
    ({"charges": "-0.005"}, "charges negative"),
    ({"age": "200", "sex": "x", "charges": "-1"}, "age out of range"),
    ({"sex": NULL, "bmi": "x"}, "bmi not numeric"),
    ({"sex": NULL}, "missing sex"),
    ({"smoker": NULL}, "missing smoker"),
    ({"region": NULL}, "missing region"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i, (changes, _) in enumerate(CASES):
        values = {**BASE, **changes}
        rows.append((i, *[None if values[f] is NULL else values[f] for f in FIELDS]))
    df = spark.createDataFrame(rows, "case int, " + ", ".join(f"{f} string" for f in FIELDS))
    return {r["case"]: r for r in validate(df.select("case", *typed_columns())).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_reason(labelled, case):
    assert labelled[case]["reject_reason"] == CASES[case][1]


def test_typed_values(labelled):
    assert labelled[3]["sex_txt"] == "female" and labelled[3]["region_txt"] == "southwest"
    assert labelled[4]["charges_d"] == Decimal("1234.57")
    assert labelled[5]["age_i"] == 19
    assert labelled[6]["bmi_d"] == Decimal("10.00")
    assert labelled[7]["bmi_d"] == Decimal("80.00")
    assert labelled[8]["charges_d"] == Decimal("0.00")
