"""Test strict parsing against Python's parsers using fuzzed input."""

import random

from pyspark.sql import functions as F

from starloom.functions import csv_text, parsing
from starloom.functions.digests import rows_digest
from tests import awkward, brute_force
from tests.support import to_multiset, create_dataframe

VALID_INPUTS = [
    "2024-02-29",
    "00010101",
    "9999-12-31T23:59:59.9999999",
    "1582-10-10 00:00",
    "20250309T023000.5",
    " +0012 ",
    "-2147483648",
]


def test_parsers_match_python_on_fuzzed_input(spark):
    rng = random.Random(5)
    inputs = {
        None,
        "",
        *VALID_INPUTS,
        *(text for values in awkward.INVALID_VALUES.values() for text in values),
    }
    for _ in range(30_000):
        text = rng.choice(VALID_INPUTS)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", *"0123469-:.,+ TZt\n\t٣"])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        inputs.add(text)
    parsers = [parsing.parse_date, parsing.parse_timestamp, parsing.parse_integer]
    parsed = create_dataframe(
        spark, "text string", [(text,) for text in inputs]
    ).select("text", *[parse(F.col("text")).alias(parse.__name__) for parse in parsers])
    assert to_multiset(
        row.values() for row in parsed.toArrow().to_pylist()
    ) == to_multiset(
        (
            t,
            brute_force.to_date(t),
            brute_force.to_timestamp(t),
            brute_force.to_integer(t),
        )
        for t in inputs
    )


def test_csv_text_round_trip(spark):
    rng = random.Random(6)

    def make_random_record():
        tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\\", "\U0001f30d"]
        lengths = rng.choices(range(5), k=rng.randint(1, 4))
        return ["".join(rng.choices(tokens, k=length)) for length in lengths]

    contents = [
        [make_random_record() for _ in range(rng.randint(1, 5))] for _ in range(2000)
    ]
    files = [
        (awkward.csv_text(c[0], c[1:], rng.choice(["\n", "\r\n"])),) for c in contents
    ]
    parsed = create_dataframe(spark, "text string", files).select(
        csv_text.split_fields(csv_text.header_line(F.col("text"))),
        F.transform(csv_text.data_records(F.col("text")), csv_text.split_fields),
    )
    assert [[header, *records] for header, records in parsed.collect()] == contents


def test_rows_digest_ignores_only_row_order(spark):
    groups = [
        [("ab", "c")],
        [("a", "bc")],
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("x", "y")],
        [("x", "y")] * 3,
        [("x", "y"), ("p", "q")],
        [("x", "q"), ("p", "y")],
        [("p", "y"), ("x", "q")],
    ]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    df = create_dataframe(spark, "number int, a string, b string", rows)
    digests = [
        d
        for _, d in sorted(df.groupBy("number").agg(rows_digest(["a", "b"])).collect())
    ]
    assert digests[-1] == digests[-2] and len(set(digests)) == len(groups) - 1
