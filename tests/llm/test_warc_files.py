import base64
import hashlib

import pytest
import zstandard

from clicktrail.llm import warc_files

LONG = "<p>" + "very long " * 200_000
HTML = {1: "<p>same", 2: None, 3: "<p>same", 4: "", 5: LONG, 6: "<p>é\r\n\r\nWARC/1.1", 7: "<p>same", -8: LONG}


def archive(spark, pages, folder, **options):
    files = warc_files.write(spark.createDataFrame(pages, "page_id long, url string, html string, payload int"), folder, **options)
    return files, warc_files.read(files).collect()


def test_pages_come_back_whole_and_copies_refer_to_the_first(spark, tmp_path):
    pages = [(i, None if i == 2 else f"http://host.example/ä b?{i}\n", html, 0) for i, html in HTML.items()]
    files, rows = archive(spark, [*pages, (None, "", "<p>same", 1), (None, "", "<p>no id", 1)], f"file://{tmp_path}/out")
    assert sum(f.n_records for f in files.collect()) == len(rows) == 10 and not any(r.problem for r in rows)
    refers = {3: 1, 7: 1, 4: 2, 5: -8}
    for r in rows:
        html = HTML.get(r.page_id) or "" if r.page_id is not None else "<p>same" if r.refers_to else "<p>no id"
        assert r.payload_bytes == len(html.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        if r.page_id is not None:
            assert r.refers_to == refers.get(r.page_id)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        assert r.payload == (html.encode() if r.refers_to is None else None)
    short = {r.page_id: r.refers_to for r in archive(spark, pages, f"{tmp_path}/short", least=8)[1]}
    assert short == {i: -8 if i == 5 else None for i in HTML}


def test_many_records_share_the_dictionary_of_the_first_frame(tmp_path):
    path = f"{tmp_path}/a.warc.zst"
    writer = warc_files.Writer(path, "2026-01-01T00:00:00Z")
    for i in range(3000):
        page = (f"<html><head><title>{i}</title></head>" + "".join(f"<p>number {i * k}</p>" for k in range(40))).encode()
        writer.add(warc_files.Record(warc_files.record_id(i), "response", None, None, page, len(page), warc_files.digest(page)))
    writer.close()
    data = open(path, "rb").read()
    assert data[:4] == warc_files.DICTIONARY
    assert [warc_files.page_id(r.id) for _, r, _ in warc_files.read_records(path)] == list(range(3000))
    at = next(i for i, (a, _) in enumerate(warc_files.read_frames(path)) if a > len(data) // 2)
    with pytest.raises(zstandard.ZstdError):  # a record can't be read without the dictionary
        zstandard.ZstdDecompressor().decompress(data[next(warc_files.read_frames(path))[0] :])
    with open(path, "wb") as f:
        f.write(data[: len(data) * 2 // 3])
    found = list(warc_files.read_records(path))
    assert len(found) > at and "cut off" in found[-1][2] and not any(p for _, _, p in found[:-1])


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"WARC-Date: ", b"Date: ", "no warc-date"),
        (b"<p>text", b"<p>texts", "bytes follow"),
        (b"<p>text", b"<p>test", "digest"),
        (b"WARC-Type: ", b"WARC-Type ", "no header field"),
    ],
)
def test_damaged_records_are_named(tmp_path, old, new, problem):
    page = b"<p>text"
    record = warc_files.Record(warc_files.record_id(1), "response", None, None, page, len(page), warc_files.digest(page))
    good = record.to_bytes("2026-01-01T00:00:00Z")
    frames = [zstandard.compress(good.replace(old, new)), bytes.fromhex("502a4d18") + bytes([2, 0, 0, 0]) + b"no", zstandard.compress(good)]
    (tmp_path / "b.warc.zst").write_bytes(b"".join(frames))
    (_, bad, said), (_, whole, nothing) = warc_files.read_records(f"{tmp_path}/b.warc.zst")
    assert bad is None and problem in said and whole.payload == page and nothing is None


def test_empty_table(spark, tmp_path):
    assert archive(spark, [], f"{tmp_path}/none")[1] == []
