"""WARC read and write tests. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, get_sample_folder, table
from tillroll.llm import queries, warc

PAGE_SCHEMA = "page_id long, url string, html string"


def get_payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(block, level=6):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(data, split_bytes, skip_damaged=False):
    reader = warc._ArchiveReader(pa.BufferReader(data))
    splits = (
        reader.owned(start, start + split_bytes, skip_damaged)
        for start in range(0, len(data), split_bytes)
    )
    return [gzip_member.offset for members in splits for gzip_member in members]


def test_pages_round_trip_regardless_of_split_size(spark, tmp_path):
    bodies = [
        None,
        "é\0\U0001f381",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "<p>long</p>" * 300_000,
    ]
    bodies += [random.Random(n).randbytes(n * 40).hex() for n in range(1, 60)]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(bodies)]
    folder = str(tmp_path / "odd name%20")
    assert warc.write_warc(table(spark, rows, PAGE_SCHEMA).coalesce(2), folder) == len(
        rows
    )
    for split_bytes in (None, 9_001):
        records_df = warc.read_warc(spark, folder, split_bytes)
        assert collect_multiset(records_df, "headers.warc-target-uri", "payload") == {
            (url, (html or "").encode()): 1 for _, url, html in rows
        }
    first_archive = gzip.decompress(
        min((tmp_path / "odd name%20").iterdir()).read_bytes()
    )
    assert first_archive.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, rows, PAGE_SCHEMA), folder)


@pytest.mark.parametrize("session, min_bytes", [("spark", 0), ("cluster", 3)])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    request, tmp_path, session, min_bytes
):
    spark = request.getfixturevalue(session)
    pages = [
        (1, None),
        (2, ""),
        (3, "ab"),
        (4, "ab"),
        (5, "own"),
        (5, "own"),
        (None, "hot"),
    ]
    pages += [(n, "hot") for n in range(10, 200)]
    rows = [
        (n, None if n == 1 else "http://a/\r\nPage-ID: 0", html) for n, html in pages
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("payload", "content", "response_id", "record")
    }
    warc.write_warc(
        table(spark, rows, PAGE_SCHEMA).withColumns(conflicting_columns),
        str(tmp_path),
        None,
        min_bytes,
    )
    index_df = warc.build_page_index(warc.read_warc(spark, str(tmp_path)))
    refers_to = dict.fromkeys([None, *range(10, 199)], 199) | (
        {} if min_bytes else {1: 2, 3: 4}
    )
    assert collect_multiset(index_df.drop("url")) == Counter(
        (
            n,
            *get_payload_size_and_digest(html),
            "revisit" if n in refers_to else "response",
            refers_to.get(n),
        )
        for n, html in pages
    )
    assert set(collect_multiset(index_df, "url")) == {
        ("about:blank",),
        ("http://a/%0D%0APage-ID:%200",),
    }


def test_each_record_belongs_to_one_split_even_with_nested_archives():
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(900)) for _ in range(200))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        member(b"x"),
        nested_archive,
        b"end",
    ]
    members = [member(block, level=0) for block in blocks]
    offsets = [0, *accumulate(map(len, members))][:-1]
    for split_bytes in (
        offsets[1],
        offsets[1] + 1,
        offsets[4] - 1,
        8_191,
        50_000,
        10**9,
    ):
        assert read_in_ranges(b"".join(members), split_bytes) == offsets


def test_corrupt_records_raise_unless_explicitly_skipped():
    members = [member(random.Random(n).randbytes(30_000)) for n in range(12)]
    offsets = [0, *accumulate(map(len, members))][:-1]
    members[6] = members[6][:500] + b"damage" + members[6][506:]
    for split_bytes in (10_000, offsets[5], offsets[6], 10**9):
        with pytest.raises(warc.CorruptArchiveError):
            read_in_ranges(b"".join(members), split_bytes)
        recovered_offsets = read_in_ranges(
            b"".join(members), split_bytes, skip_damaged=True
        )
        assert (
            {*offsets[:4], *offsets[7:]}
            <= set(recovered_offsets)
            <= set(offsets) - {offsets[6]}
        )
    with pytest.raises(warc.CorruptArchiveError):
        read_in_ranges(b"".join(members[:3])[:-1], 10_000)


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert warc.build_page_index(warc.read_warc(spark, str(tmp_path))).isEmpty()


def test_archives_all_sample_pages(spark):
    folder = get_sample_folder("sf0.01")
    pages = queries.read_table(spark, folder, "pages").collect()
    index_df = queries.archived_pages(spark, folder)
    actual = collect_multiset(index_df, "page_id", "payload_bytes", "payload_digest")
    assert actual == {
        (page.page_id, *get_payload_size_and_digest(page.html)): 1 for page in pages
    }
