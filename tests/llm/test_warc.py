"""Web archives: exact round trips and the salvage of damaged files."""

import io

from claimsmith.llm import warc

PAGES = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://d\r\nX: y", ""),
         (5, "http://e", "x" * 400_000), (5, "http://e", "x" * 400_000)]


def test_round_trip_with_revisits(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, sha1 string")
    rows = warc.read_archives(warc.write_archives(pages)).collect()
    assert all(r.reason is None for r in rows)
    found = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows if r.page_id != 5)
    assert found == [(1, "revisit", 2, 9), (2, "response", None, 9), (3, "revisit", 4, 0), (4, "response", None, 0)]
    assert sorted(r.record_type for r in rows if r.page_id == 5) == ["response", "revisit"]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_records_are_quarantined():
    for pack in (warc.compressed, bytes):
        records = [pack(warc.page_record(i, "http://x", b"page %d " % i * 50, None, False, i)) for i in range(6)]
        damaged = bytearray(records[2])
        damaged[len(damaged) // 2] ^= 0xFF
        data = b"".join([records[0], b"garbage", records[1], bytes(damaged), records[3], records[4], records[5][:-9]])
        items = list(warc.SalvageReader(io.BytesIO(data)))
        whole = [x for x in items if isinstance(x, warc.Record)]
        assert [x.payload for x in whole] == [b"page %d " % i * 50 for i in (0, 1, 3, 4)]
        gaps = [(x.start, x.end) for x in items if isinstance(x, warc.Gap)]
        ends = [x.end for x in whole]
        assert gaps == [(ends[0], whole[1].start), (ends[1], whole[2].start), (ends[3], len(data))]


def test_records_after_a_wrong_length_are_recovered():
    for pack in (warc.compressed, bytes):
        records = [warc.page_record(i, "http://x", b"page %d " % i * 5_000, None, False, i) for i in range(200)]
        start, _, rest = records[3].partition(b"\r\nContent-Length: ")
        records[3] = start + b"\r\nContent-Length: 99999" + rest  # made-up damage: longer than the archive
        data = b"".join(map(pack, records))
        items = list(warc.SalvageReader(io.BytesIO(data)))
        whole = [x for x in items if isinstance(x, warc.Record)]
        assert [x.headers["warc-record-id"] for x in whole] == [f"<urn:page:{i}:{i}>" for i in range(200) if i != 3]
        assert all(warc.digest(x.payload) == x.headers["warc-payload-digest"][5:] for x in whole)
        assert [(x.start, x.end) for x in items if isinstance(x, warc.Gap)] == [(whole[2].end, whole[3].start)]
