"""Tests for line validation rules, using edge cases and a pure Python reference implementation."""

import re
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from feedmetrics.functions.text import PADDING_CHARS, ascii_title, byte_hash, parse_date
from feedmetrics.operators.validation import FeedLayout, get_accepted_lines, classify
from feedmetrics.sources.generator import HEADER
from tests.support import feed, line, sorted_rows

# The malformed lines are synthetic test data. Accepted lines map to a (region, visitors) tuple.
CASES = {
    "": "IGNORED",
    " \t ": "IGNORED",
    None: "IGNORED",
    HEADER: "IGNORED",
    "  store_id,x": "IGNORED",
    "store_id_7,North,5,1,2020-01-01": "IGNORED",
    "STORE_ID,region,visitors,a,b": "VISITORS_NAN",
    "S1,North,5,1": "FIELDS",
    ",,,,": "STORE_ID",
    " , ,-1,1,d": "STORE_ID",
    "S1, ,5,1,d": "REGION",
    '"S,1",North,5,1,d': "VISITORS_NAN",
    "S1,North,5,,": ("North", 5),
    "S1,North,5,x,y,z": ("North", 5),
    "S1,\tNorth , 5\t,1,d": ("North", 5),
    "S1,\x00north,5,abc,not-a-date": ("north", 5),
    line(visitors="-1"): "VISITORS_NEGATIVE",
    line(visitors=-(2**63)): "VISITORS_NEGATIVE",
    line(visitors="-0"): ("North", 0),
    line(visitors="+5"): ("North", 5),
    line(visitors="00012"): ("North", 12),
    line(visitors="１２"): ("North", 12),
    line(visitors=2**63 - 1): ("North", 2**63 - 1),
    **{
        line(visitors=text): "VISITORS_NAN"
        for text in ("", "12x", "5.7", "1e3", 2**63, "\N{NO-BREAK SPACE}5", "𝟙")
    },
}


def collect_parse_results(spark, lines):
    rows = classify(feed(spark, lines)).orderBy("line_id").collect()
    return [
        (
            (row.region, row.visitors)
            if row.outcome == "ACCEPTED"
            else row.reject_reason or "IGNORED"
        )
        for row in rows
    ]


def reference_parse_line(text):
    text = text.strip(PADDING_CHARS)
    fields = [field.strip(PADDING_CHARS) for field in text.split(",")]
    if not text or text.startswith("store_id"):
        return "IGNORED"
    if len(fields) < 5:
        return "FIELDS"
    store, region, visitors = fields[:3]
    if not store or not region:
        return "REGION" if store else "STORE_ID"
    is_integer = re.fullmatch(r"[+-]?\d+", visitors) and ord(max(visitors)) < 0x10000
    if not is_integer or int(visitors) not in range(-(2**63), 2**63):
        return "VISITORS_NAN"
    return "VISITORS_NEGATIVE" if int(visitors) < 0 else (region, int(visitors))


def test_classifies_edge_cases(spark):
    assert dict(zip(CASES, collect_parse_results(spark, CASES))) == CASES


def test_random_lines_match_reference_parser(spark):
    rng = Random(1)
    tokens = [
        *"0123456789" * 3,
        *"+-. \t\x00\x1f\x7f\xa0\x85é٣５𝟙🏬",
        "store_id",
        "9" * 18,
    ]

    def generate_field():
        return "".join(rng.choices(tokens, k=rng.randint(0, 3)))

    def generate_line():
        return ",".join(generate_field() for _ in range(rng.choice([1, 4, 5, 5, 6])))

    lines = [generate_line() for _ in range(20_000)]
    assert collect_parse_results(spark, lines) == [
        reference_parse_line(text) for text in lines
    ]


def test_parses_all_unicode_bmp_decimal_digits(spark):
    digits = [char for char in map(chr, range(0x10000)) if char.isdecimal()]
    actual = collect_parse_results(
        spark, [line(visitors=f"1{digit}") for digit in digits]
    )
    assert actual == [("North", 10 + int(digit)) for digit in digits]


def test_layout_requires_all_referenced_fields(spark):
    lines_df = feed(spark, ["S1,North,5", "S1,North,5,20,2020-01-15"])
    layout = FeedLayout(group_field=5, measure_field=4, min_fields=3)
    records_df = get_accepted_lines(lines_df, layout).select("region", "visitors")
    assert sorted_rows(records_df) == [("2020-01-15", 20)]


def test_field_positions_are_one_based():
    with pytest.raises(ValueError, match="counted from 1"):
        FeedLayout(group_field=0)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parse_date,
            {"0001-01-01": date(1, 1, 1), "2023-02-29": None, "2020-1-5": None},
        ),
        (
            ascii_title,
            {"nORTH  east": "North  East", "éAST\twEST": "éast\twest", "ß İ": "ß İ"},
        ),
        (byte_hash, {"": 1, "a": 31 + 97, "é": ((31 - 61) * 31 - 87) % 2**31}),
    ],
)
def test_text_functions(spark, function, cases):
    assert (
        dict(feed(spark, cases).select("line", function(F.col("line"))).collect())
        == cases
    )
