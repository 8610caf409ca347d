from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import table
from tillroll.functions.parsing import (
    parse_number,
    parse_quantity,
    parse_timestamp,
    parse_whole,
)

# The malformed values are synthetic.
CASES = {
    parse_whole: {
        "12": 12,
        "+3": 3,
        "-007": -7,
        " 4": None,
        "2.0": None,
        "2147483648": None,
    },
    parse_number: {
        " 2.95 ": 2.95,
        "-.5": -0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        **dict.fromkeys(
            ["2,95", "1d", "NaN", "Infinity", "\t1", "1\n", ".", "1e", "٣"]
        ),
        "1" * 50_000 + "x": None,
    },
    parse_quantity: {
        "2.7": 2,
        "-2.7": -2,
        "0.5": 0,
        "2147483647.9": 2147483647,
        **dict.fromkeys(["2147483648", "1e400", "3 pcs"]),
    },
    parse_timestamp: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00"]
        ),
        **dict.fromkeys(["2024-01-01", "2024-01-01T09:00:00", "12/1/2009 7:45"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parses_valid_input_and_returns_null_otherwise(spark, parse, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {**CASES[parse], "": None, None: None}
    input_df = table(session, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parse(F.col("text"))).collect()) == expected
