"""Fuzz the JSON reader and CSV writer with random and malformed text, using the standard library as a reference."""

import csv
import json
import random
from pathlib import Path

from funnelrank.sources.lead_files import explode_leads, parse_lead_files
from funnelrank.sources.schemas import DOUBLE, LEAD_SCHEMA, LONG, STRING
from funnelrank.sources.upload_csv import (
    CONVERSION_COLUMNS,
    read_upload_csv,
    write_upload_csv,
)
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows

NUMBERS = [
    "0",
    "-0",
    "7",
    "7.0",
    "7e0",
    "1E+2",
    "0.1",
    "1e999",
    "1e-999",
    "0." + "3" * 50,
    "1" * 45,
    "2.675",
]
BOUNDARY_NUMBERS = [
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    str(-(2**63) - 1),
    str(2**53 + 1),
    "0.30000000000000004",
]
NON_NUMERIC_VALUES = [
    '"7"',
    '""',
    '" é\\u0000\\n\\"\\ud83d\\ude00"',
    '"NaN"',
    "true",
    "null",
    "[1]",
    '{"raw_score": 1}',
]
CORRUPTION_TOKENS = [
    "",
    ",",
    "]",
    "[",
    "}",
    '"',
    "'",
    "\\",
    "\n",
    "\x0b",
    " ",
    "0",
    ".",
    "+",
    "/**/",
    "NaN",
    "\ufeff",
]


def reject(constant):
    raise ValueError(constant)


def coerce_or_none(value, data_type):
    if data_type == DOUBLE and type(value) in (int, float):
        return float(value)
    is_valid_long = (
        data_type == LONG and type(value) is int and -(2**63) <= value < 2**63
    )
    return (
        value if is_valid_long or (data_type == STRING and type(value) is str) else None
    )


def parse_leads_in_python(file_name, content):
    try:
        elements = json.loads(content, parse_constant=reject)
    except ValueError:
        return []
    records = (
        [element if type(element) is dict else {} for element in elements]
        if type(elements) is list
        else []
    )
    return [
        (
            file_name,
            position,
            *[
                coerce_or_none(record.get(field.name), field.dataType)
                for field in LEAD_SCHEMA
            ],
        )
        for position, record in enumerate(records, start=1)
    ]


def test_lead_file_parsing_matches_strict_json_parser(spark):
    rng = random.Random(11)
    values = NUMBERS + BOUNDARY_NUMBERS + NON_NUMERIC_VALUES
    names = [*LEAD_SCHEMA.names, "RAW_SCORE", "", *[f"é{n}" for n in range(40)]]

    def generate_element():
        fields = [
            f'"{rng.choice(names)}": {rng.choice(values)}'
            for _ in range(rng.choice([0, 3, 20, 90]))
        ]
        return rng.choice(["{" + ", ".join(fields) + "}"] * 5 + [rng.choice(values)])

    def generate_content():
        text = (
            "["
            + ",\r\n".join(generate_element() for _ in range(rng.randrange(4)))
            + "]"
        )
        offset = rng.choice([0, len(text) - 1, len(text), rng.randrange(len(text))])
        return rng.choice(
            [
                text,
                text[:offset]
                + rng.choice(CORRUPTION_TOKENS)
                + text[offset + rng.randrange(2) :],
            ]
        )

    files = [
        {"file_name": str(index), "content": generate_content()}
        for index in range(3000)
    ]
    expected = [
        lead for file in files for lead in parse_leads_in_python(*file.values())
    ]
    assert_same_rows(
        explode_leads(
            parse_lead_files(make_dataframe(spark, "lead_files", files))
        ).collect(),
        expected,
    )


def test_upload_csv_round_trip_preserves_special_characters(spark, out):
    rng = random.Random(12)
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "'",
        "é",
        "😀",
        "\ufeff",
        "\x01",
    ]
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5))
        for _ in range(3000)
    ]
    write_upload_csv(spark.createDataFrame(rows, list(CONVERSION_COLUMNS)), out, "feed")
    assert_same_rows(read_upload_csv(out, "feed").collect(), rows)

    stdlib_rows = []
    for path in Path(out.path("feed")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += list(csv.reader(file, strict=True))[1:]
    assert_same_rows(stdlib_rows, rows)
