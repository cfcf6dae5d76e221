import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, md5

from claimhouse.llm import capture_index
from claimhouse.llm.capture_index import capture_histories, url_key
from claimhouse.llm.queries import archived_pages, read_table
from claimhouse.llm.warc import read_warc, write_warc
from claimhouse.session import new_scratch_path
from tests.llm.support import run_with_empty_input_check
from tests.support import make_df, rows_of, settings

PAGES_DDL = "page_id long, url string, html string"
NOON = datetime(1970, 1, 1, 12, tzinfo=timezone.utc)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_preserves_edge_case_pages(spark):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    large_html = "x" * (17 << 20)
    cases = [
        (
            1,
            "http://a/ü b\r\nX: y",
            warc_like_html,
            "http://a/%C3%BC%20b%0D%0AX:%20y",
            9,
        ),
        *[(9, "http://a/", warc_like_html, "http://a/", None)] * 2,
        (None, "http://b/", warc_like_html, "http://b/", 9),
        (-3, None, None, "about:blank", -2),
        (-2, "", "", "about:blank", None),
        (5, "http://c/", large_html, "http://c/", None),
    ]

    def round_trip(pages):
        warc_dir = new_scratch_path(spark, "archives")
        write_warc(pages.withColumn("payload", lit("clash")), warc_dir, lit(NOON))
        records_df = read_warc(spark, warc_dir).withColumn("payload", md5("payload"))
        return records_df.drop("captured_at", "file", "offset", "length")

    def build_expected_record(page_id, _, html, url, original_id):
        payload = (html or "").encode()
        payload_md5 = None if original_id else hashlib.md5(payload).hexdigest()
        return (
            page_id,
            url,
            "revisit" if original_id else "response",
            original_id,
            len(payload),
            digest(html),
            payload_md5,
        )

    records = run_with_empty_input_check(
        spark, PAGES_DDL, [case[:3] for case in cases], round_trip
    )
    assert Counter(map(tuple, records)) == Counter(
        build_expected_record(*case) for case in cases
    )


def test_record_offsets_point_to_gzip_members_and_corrupt_file_is_reported(
    spark, tmp_path
):
    pages = make_df(
        spark,
        PAGES_DDL,
        (1, "u", "long enough"),
        (2, "v", "long enough"),
        (3, "w", "tiny"),
        (4, "x", "tiny"),
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        write_warc(
            pages.coalesce(1), str(tmp_path / "good"), lit(NOON), min_revisit_bytes=5
        )
    [warc_file] = (tmp_path / "good").glob("*.warc.gz")
    content = warc_file.read_bytes()
    index = read_warc(spark, str(tmp_path / "good")).orderBy("page_id").collect()
    records = [
        gzip.decompress(content[row.offset :][: row.length]).decode() for row in index
    ]
    assert [row.record_type for row in index] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    assert records[1].startswith("WARC/1.1\r\n") and records[1].endswith(
        "\r\n\r\nlong enough\r\n\r\n"
    )
    assert "WARC-Date: 1970-01-01T12:00:00Z" in records[1]
    assert (
        records[1].split("\r\n")[2].replace("WARC-Record-ID", "WARC-Refers-To")
        in records[0]
    )

    # Truncate the file to simulate corruption.
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad/cut.warc.gz").write_bytes(content[:-5])
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path / "bad")).collect()


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.org/A?z=1&b=2#top": "org,example)/a?b=2&z=1",
        "http://me@blog.example.org:80": "org,example,blog)/",
        "example.org:8080/a b": "org,example:8080)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_df(spark, "url string", *zip(expected))
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected
    )


def test_capture_histories_are_sorted_across_runs_and_shards(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "LINES_PER_RUN", 37)
    monkeypatch.setattr(capture_index, "LINES_PER_SHARD", 40)
    rng = random.Random(0)
    urls = [
        None,
        "http://hot.example/é",
        *["http://hot.example/"] * 30,
        *(f"http://s{n}.example/" for n in range(30)),
    ]
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(99)),
    ]
    rows = [
        (page_id, rng.choice(urls), rng.choice(timestamps), "clash")
        for page_id in range(800)
    ]
    rows += rows[:3]
    schema = "page_id long, url string, captured_at timestamp, position string"
    index = sorted(
        run_with_empty_input_check(spark, schema, rows, capture_histories),
        key=lambda row: row.position,
    )

    assert [row.position for row in index] == list(range(len(rows)))
    assert Counter(row[:2] for row in index) == Counter(row[:2] for row in rows)
    assert index == sorted(
        index, key=lambda row: (row.url_key, row.captured_at or datetime.min)
    )
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]


def test_round_trip_preserves_sample_data(spark, sample_archive):
    pages = read_table(spark, sample_archive, "pages").collect()
    expected = sorted(
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    )
    assert (
        rows_of(
            archived_pages(spark, sample_archive),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
