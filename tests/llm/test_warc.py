import gzip

import pytest

from shelfmark.llm import warc
from shelfmark.llm.warc import Extent
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import assert_matches_sql

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ROWS = [
    (1, "http://a.test/ 1", "copy"),
    (2, None, "é"),
    (3, "urn:c", "copy"),
    (4, None, "é"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "with blank"
    pages_df = make_df(spark, PAGES_SCHEMA, ROWS).coalesce(1)
    return archive_dir, warc.write_archives(
        pages_df, str(archive_dir), min_revisit_bytes=3
    )


def test_round_trip_matches_sql(spark, corpus):
    assert_matches_sql(spark, "warc_round_trip", corpus)


def test_revisit_resolves_payload_from_filtered_out_response(archive):
    archive_dir, index_df = archive
    records_df = warc.read_records(index_df.filter("page_id <= 2"), str(archive_dir))
    assert collect_sorted_rows(records_df.drop("payload_digest")) == [
        (1, "http://a.test/%201", "revisit", 3, b"copy"),
        (2, None, "response", None, "é".encode()),
    ]


def test_index_points_to_complete_valid_warc_records(archive):
    archive_dir, index_df = archive
    headers = {}
    for row in index_df.collect():
        gzip_member = (archive_dir / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        raw_header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers[row.page_id] = dict(line.split(": ") for line in lines)
        assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        assert int(headers[row.page_id]["Content-Length"]) == len(body) - 4
        assert (b"copy" in body) == (row.page_id == 3)
    assert headers[1]["WARC-Refers-To"] == headers[3]["WARC-Record-ID"]


def test_read_raises_on_invalid_offset(archive):
    archive_dir, index_df = archive
    with pytest.raises(Exception, match="decompressing"):
        warc.read_records(
            index_df.withColumn("offset", index_df["offset"] + 1), str(archive_dir)
        ).collect()


def test_coalesces_nearby_extents_in_same_file():
    a = Extent("x", 0, 10)
    b = Extent("x", 15, 5)
    c = Extent("x", 26, 4)
    large = Extent("x", 30, warc.READ_BYTES)
    other_file = Extent("y", 30, 1)
    assert warc.coalesce_extents([other_file, c, b, large, a, b], 5) == [
        [a, b],
        [c],
        [large],
        [other_file],
    ]
