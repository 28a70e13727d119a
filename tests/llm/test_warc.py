import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from habitscope.llm import jobs, warc


def plain(rows) -> dict:
    """page: (bytes, digest, type, refers to), by the definition."""
    payloads = {i: (html or "").encode() for i, html in rows}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    out = {}
    for i, p in payloads.items():
        again = len(p) >= 100 and first[p] != i
        out[i] = (len(p), hashlib.sha256(p).hexdigest(), "revisit" if again else "response", first[p] if again else None)
    return out


def test_pages_table(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    want = plain([tuple(r) for r in jobs.table(spark, folder, "pages").select("page_id", "html").collect()])
    rows = jobs.page_archives(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_odd_payloads_round_trip(spark, tmp_path):
    # Made-up pages; one holds text that looks like a record.
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
    pages = [(5, "http://a.example/\r\nX: y", "é" * 60), (3, None, "é" * 60), (9, "u", "é" * 60), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", tricky), (8, "u", tricky + "\n"), (10, "u", "x" * 300_000), (11, "u", "\n")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("own column"))
    warc.write_archives(docs.repartition(2), str(tmp_path / "a"), records_per_file=4)
    archived = warc.read_archives(spark, str(tmp_path / "a"))
    stored = {r["record_id"]: r for r in archived.collect()}
    assert len(stored) == len(pages) and stored["<urn:page:3>"]["uri"] == ""
    assert stored["<urn:page:5>"]["payload"] is None and stored["<urn:page:5>"]["bytes"] == 120
    assert all(stored[f"<urn:page:{i}>"]["payload"] == (html or "").encode() for i, _, html in pages if i not in (5, 9))
    found = {r["record_id"]: (r["bytes"], r["digest"], r["type"], r["refers_to"]) for r in warc.resolve_revisits(archived).collect()}
    want = plain([(i, html) for i, _, html in pages])
    assert found == {f"<urn:page:{i}>": (*w[:3], w[3] and f"<urn:page:{w[3]}>") for i, w in want.items()}


def test_each_record_is_one_gzip_member(spark, data_dir, tmp_path):
    pages = jobs.table(spark, str(data_dir / "sf0.001"), "pages")
    warc.write_archives(pages, str(tmp_path / "a"), records_per_file=7)
    index = spark.read.parquet(str(tmp_path / "a" / "index")).orderBy("file", "offset").collect()
    assert len(index) == pages.count()
    sizes = {}
    for row in index:
        assert row["offset"] == sizes.get(row["file"], 0)
        sizes[row["file"]] = row["offset"] + row["length"]
        with open(tmp_path / "a" / row["file"], "rb") as archive:
            archive.seek(row["offset"])
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(archive.read(row["length"]))
        assert member.eof and not member.unused_data
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: ") and record.endswith(b"\r\n\r\n")
        assert [r[0] for r in warc.records(io.BytesIO(record))] == [row["record_id"]]
    assert sizes == {f.name: f.stat().st_size for f in (tmp_path / "a").glob("*.gz")}


@pytest.mark.parametrize("rows", [[], [(None, None, None), (None, "u", "y" * 100), (None, "u", "y" * 100)], [(1, "u", "y" * 100), (1, "u", "y" * 100), (None, "u", "y" * 100), (2, "u", "y" * 100)]])
def test_empty_null_and_repeated_rows(spark, tmp_path, rows):
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    types = [r["type"] for r in warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "a"))).collect()]
    assert sorted(types) == ["response"] * (len(rows) if len(rows) < 4 else 2) + ["revisit"] * (2 if len(rows) == 4 else 0)
