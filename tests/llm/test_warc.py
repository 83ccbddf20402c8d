from __future__ import annotations

import gzip
import json
import random
from collections import Counter
from datetime import UTC, datetime

from tests.llm.corpus import random_text, table
from tillhouse.llm import warc
from tillhouse.llm.warc_records import encode_record

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_through_write_normalise_and_read(spark, tmp_path):
    # Include a synthetic page with an embedded WARC record, and a URL that attempts header injection.
    embedded_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" + "x" * 100
    rows = [
        *(
            (page_id, f"https://example.org/{page_id}", embedded_record)
            for page_id in (7, 3, 3, None)
        ),
        *[
            (10, None, None),
            (11, "", ""),
            (
                12,
                "https://example.org/é x\r\nWARC-Type: revisit",
                random_text(1, 400_000),
            ),
        ],
        *[
            (20, "a:", "y" * 99),
            (21, "a:", "y" * 99),
            (22, "a:", "é" * 50),
            (23, "a:", "é" * 50),
        ],
    ]
    stream_dir = str(tmp_path / "the streams")
    seekable_dir = str(tmp_path / "seekable [1]")
    archives_df = warc.write_archives(
        table(spark, rows, PAGE_SCHEMA),
        stream_dir,
        datetime(2026, 1, 1, tzinfo=UTC),
        file_bytes=1,
    )
    assert archives_df.count() == len(rows)
    assert {
        row.damage
        for row in warc.normalise_archives(archives_df, seekable_dir).collect()
    } == {None}
    records = warc.read_records(
        warc.read_index(spark, seekable_dir), seekable_dir
    ).collect()

    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    resolved = [
        (record, responses[record.refers_to_record or record.record_id])
        for record in records
    ]
    restored = Counter(
        (record.page_id, bytes(response.payload).decode())
        for record, response in resolved
    )
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    revisits = {
        record.page_id: response.page_id
        for record, response in resolved
        if record.record_type == "revisit"
    }
    assert revisits == {7: 3, None: 3, 23: 22}
    urls = {record.page_id: record.url for record in records}
    assert (urls[10], urls[12]) == (
        "about:blank",
        "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    )


def test_normalise_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    rng = random.Random(1)
    records = [
        encode_record({"WARC-Type": "resource"}, rng.randbytes(size))
        for size in (0, 10, 3 << 20)
    ]
    records.insert(
        1, b"WARC/1.0\r\nwarc-type:\r\n metadata\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    valid_archive = gzip.compress(b"".join(records), 1)
    # File contents and the number of recoverable records. The "bad-" files are deliberately corrupt.
    sources = {
        "stream": (valid_archive, 4),
        "members": (b"".join(gzip.compress(record, 1) for record in records), 4),
        "empty": (b"", 0),
        "bad-cut": (valid_archive[:-5000], 3),
        "bad-junk": (gzip.compress(records[0] + b"junk\r\n"), 1),
        "bad-plain": (b"not gzip", 0),
    }
    for name, (content, _) in sources.items():
        (tmp_path / "in put" / name).mkdir(parents=True)
        (tmp_path / "in put" / name / "crawl.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, str(tmp_path / "in put"))
    edge_case_df = table(
        spark, [(None,), (str(tmp_path / "in put/empty/crawl.warc.gz"),)], "path string"
    ).select("path")
    report = warc.normalise_archives(
        archives_df.union(archives_df).union(edge_case_df), str(tmp_path / "out")
    ).collect()

    assert sorted(row.source.split("/")[-2] for row in report) == sorted(sources)
    for row in report:
        name, target = (
            row.source.split("/")[-2],
            tmp_path / "out" / row.path.rsplit("/", 1)[1],
        )
        assert (row.n_records, row.damage is not None) == (
            sources[name][1],
            name.startswith("bad"),
        )
        entries = map(
            json.loads,
            target.with_name(target.name + warc.INDEX_SUFFIX).read_text().splitlines(),
        )
        members = [
            target.read_bytes()[entry["offset"] :][: entry["length"]]
            for entry in entries
        ]
        assert list(map(gzip.decompress, members)) == records[: row.n_records]
        assert b"".join(members) == target.read_bytes()
