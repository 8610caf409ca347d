"""Generate a small dataset with nulls, ties, duplicates, skewed keys and malformed text.

All values, including the corrupted CSV lines, are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tests.support import HEADER, write_parquet
from tillroll.schema import FEED_SCHEMA, LINE_COLUMNS, LINE_SCHEMA

TEXT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "customer_id" else StringType())
        for name in LINE_COLUMNS
    ]
)
ARCHIVE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_line", StringType()),
    ]
)

STOCK_CODES = [
    "A1",
    "a1",
    "A1 ",
    "",
    "B2",
    "C3",
    "D4",
    "E5",
    "Ａ",
    "\U0001f381",
    "F6",
    "G7",
]
DESCRIPTIONS = [
    "",
    " ",
    "\t",
    'TIN 9" TALL',
    "JAR W\\LID",
    "BOWL, RED",
    "ＡＡ",
    "\U0001f381X",
]
COUNTRIES = ["UK"] * 6 + ["uk", "UK ", "", "Øster", None]
PRICES = [2.5, 2.5, 2.5, 1.25, 4.0, 0.125, 250.0, 0.0, -3.0, None]
QUANTITIES = [1, 1, 2, 2, 3, 12, 2_147_483_647, 0, -1, -2, -2_147_483_648, None]
# Start times of activity bursts around year ends, a leap day and both DST transitions.
TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 0),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 7, 4, 9, 0),
    datetime(2023, 11, 5, 0, 30),
    datetime(2023, 12, 31, 22, 30),
    datetime(2024, 1, 30, 23, 30),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 10, 1, 30),
]
DELAYS = [
    timedelta(minutes=1),
    timedelta(hours=30),
    timedelta(hours=48),
    timedelta(hours=48, microseconds=1),
    timedelta(days=200),
    timedelta(seconds=-1.5),
    timedelta(days=-300),
]
BAD_NUMBERS = [
    "2.7",
    "0.5",
    "+3",
    " 4 ",
    "1e1",
    ".5",
    "5.",
    "3 pcs",
    "1,5",
    "",
    "1d",
    "\t2",
    "NaN",
]
BAD_NUMBERS += [
    "2147483647.9",
    "2147483648",
    "9" * 25,
    "-",
    ".",
    "٣",
    "Infinity",
    "0x1F",
]
BAD_DATES = [
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-1-5 09:00:00",
    "2024-01-05",
    "",
]
BAD_DATES += [
    "2024-01-05T09:00:00",
    " 2024-01-05 09:00:00",
    "2024-01-05 09:00:60",
    "5/1/2024 7:45",
]
MALFORMED_CSV_LINES = [
    '1,"A1,MUG,1,,1,1,UK',
    '1,A1,6" MUG,1,,1,1,UK',
    '1,"A"1,MUG,1,,1,1,UK',
    '"',
]
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    " \t",
    "1;A1;MUG",
    "1,A1",
    ",,,,,,,",
    '"","","","","","","",""',
    HEADER,
]
EDGE_CASE_CSV_LINES += [
    '#1,A1,"""",1,,1,1,UK',
    "1,A1,MUG,1,,1,1,UK,extra",
    '1,A1,"A\\",1,,"2.5","7",UK ',
]


def _generate_invoice_lines(rng, min_rows):
    rows = []
    while len(rows) < min_rows:
        invoice = rng.choice(
            ["7"] * 30 + ["", None] + [str(number) for number in range(60)]
        )
        customer_id = rng.choice(
            [1] * 12 + [None, None, -5, 2**40] + list(range(2, 22))
        )
        timestamp = rng.choice(TIMESTAMPS) + timedelta(
            minutes=rng.choice([0, 29, 30, 60, 91, 1440])
        )
        country = rng.choice(COUNTRIES)
        for _ in range(rng.randint(1, 9)):
            stock_code = rng.choice([*STOCK_CODES, None])
            base_name = (
                f"MUG {STOCK_CODES.index(stock_code) // 2}" if stock_code else "MUG"
            )
            name_variants = [
                base_name,
                base_name.lower(),
                f" {base_name}  ",
                base_name.replace(" ", "  "),
                None,
            ]
            row = (
                invoice,
                stock_code,
                rng.choice(
                    DESCRIPTIONS if stock_code in ("B2", "G7") else name_variants
                ),
                rng.choice(QUANTITIES[:6] if rng.random() < 0.8 else QUANTITIES),
                rng.choice(
                    [timestamp] * 12 + [timestamp + timedelta(microseconds=1), None]
                ),
                rng.choice(PRICES),
                customer_id,
                country,
            )
            rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows


def _to_dirty_text_row(rng, row):
    (
        invoice,
        stock_code,
        description,
        quantity,
        timestamp,
        price,
        customer_id,
        country,
    ) = row

    def maybe_corrupt(text, bad_values):
        return rng.choice(bad_values) if rng.random() < 0.2 else text

    return (
        invoice,
        stock_code,
        description,
        maybe_corrupt(None if quantity is None else str(quantity), BAD_NUMBERS),
        maybe_corrupt(timestamp and timestamp.strftime("%Y-%m-%d %H:%M:%S"), BAD_DATES),
        maybe_corrupt(
            None if price is None else str(price),
            [v for v in BAD_NUMBERS if v != "NaN"],
        ),
        rng.choice([None, float("nan")]) if customer_id is None else float(customer_id),
        country,
    )


def to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def build_archive_rows(lines_by_file):
    """Build line archive rows from a mapping of file names to their lines."""
    return [
        (file_name, line_no, raw_line)
        for file_name, lines in lines_by_file.items()
        for line_no, raw_line in enumerate(lines, start=1)
    ]


def write_data_folder(folder, lines=(), text=(), feed=(), export=(), uploads=()):
    """Write the invoice tables to ``folder`` as Parquet and return its path."""
    write_parquet(f"{folder}/invoice_lines.parquet", lines, LINE_SCHEMA)
    write_parquet(f"{folder}/invoice_text.parquet", text, TEXT_SCHEMA)
    write_parquet(f"{folder}/invoice_feed.parquet", feed, FEED_SCHEMA)
    write_parquet(f"{folder}/invoice_csv.parquet", export, ARCHIVE_SCHEMA)
    write_parquet(f"{folder}/invoice_uploads.parquet", uploads, ARCHIVE_SCHEMA)
    return str(folder)


def write_edge_case_folder(folder, seed=0):
    rng = random.Random(seed)
    lines = _generate_invoice_lines(rng, 900)
    null_date_row = ("8", "Z9", None, 1, None, 1.0, 90, None)
    null_price_row = ("9", "Z9", None, 1, TIMESTAMPS[0], None, 91, "X")
    lines += [null_date_row, null_price_row]
    feed_lines = _generate_invoice_lines(rng, 300) + rng.sample(lines, 30)
    feed_lines += rng.sample(feed_lines, 40) + [
        ("10", "N1", " NEW ", 1, TIMESTAMPS[-1], 1.0, 92, "UK")
    ]
    feed = [
        (
            index,
            rng.randint(1, 12),
            (row[4] or TIMESTAMPS[-1]) + rng.choice(DELAYS),
            *row,
        )
        for index, row in enumerate(feed_lines)
    ]
    text_rows = [
        _to_dirty_text_row(rng, row) for row in _generate_invoice_lines(rng, 500)
    ]
    text_rows += rng.sample(text_rows, 30)
    csv_lines = [to_csv_line(row) for row in text_rows]
    long_line = to_csv_line(["1", "A1", 'a "note", ' * 3000, "1", "", "1", "1", "UK"])
    export = {
        "a.csv": [HEADER, *csv_lines[:200], *EDGE_CASE_CSV_LINES],
        "_b c+%20:*é.csv": [HEADER, *csv_lines[200:], long_line],
        "header only.csv": [HEADER],
    }
    uploads = {
        "mixed.csv": [
            HEADER,
            *csv_lines[:300],
            *EDGE_CASE_CSV_LINES,
            *MALFORMED_CSV_LINES,
            long_line,
        ],
        "typed.csv": [
            '"In,v",,"""",d,e,f,g,h',
            '1,9999999999,1e3,+4,2024-03-10 02:30:00, 1,"",x',
        ],
        "bad header.csv": ["Invoice;StockCode", "1,2,3,4,5,6,7,8"],
        "no records.csv": [HEADER, ""],
    }
    headerless_rows = [("no header.csv", 5, "1,2,3,4,,6,7,8")]
    return write_data_folder(
        folder,
        lines,
        text_rows,
        feed,
        build_archive_rows(export),
        build_archive_rows(uploads) + headerless_rows,
    )
