"""ZIP archives: unpacked lines and unreadable archives against a plain
Python reading of the same bytes."""

from __future__ import annotations

import datetime
import io
import zipfile
from collections import Counter

import duckdb
import pandas as pd
import pytest

from brute_force import is_blank, split_line
from compare import normalise, spark_rows
from conftest import data_dir
from loglens.plans import queries
from loglens.sources import archives

LINE = '10.0.0.{i} - - [02/Mar/2026:02:36:5{i} -0300] "GET /a{i}?q=1 HTTP/1.1" 200 {i}'


def _python_rows(rows):
    """(archive, member, line_no, fields...) for readable archives."""
    out = Counter()
    bad = set()
    for name, content in rows:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                if z.testzip() is not None:
                    raise zipfile.BadZipFile("crc")
                for info in z.infolist():
                    if info.is_dir():
                        continue
                    text = z.read(info).decode("utf-8", errors="replace")
                    for n, line in enumerate(text.split("\n"), start=1):
                        line = line[:-1] if line.endswith("\r") else line
                        if not is_blank(line):
                            out[(name, info.filename, n, *split_line(line))] += 1
        except Exception:
            bad.add(name)
    return out, bad


def _zip(members: dict[str, bytes], dirs=("logs/",)) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for d in dirs:
            z.writestr(d, b"")
        for name, data in members.items():
            z.writestr(name, data)
    return buffer.getvalue()


def _corrupt_member(content: bytes) -> bytes:
    """Flip one byte inside the compressed data so the checksum fails."""
    data = bytearray(content)
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        info = [i for i in z.infolist() if not i.is_dir()][0]
    start = info.header_offset + 30 + len(info.filename.encode()) + len(info.extra)
    data[start + info.compress_size // 2] ^= 0xFF
    return bytes(data)


@pytest.fixture(scope="module")
def made_archives():
    good = _zip(
        {
            "logs/access_log.txt": "\n".join(LINE.format(i=i) for i in range(1, 4)).encode() + b"\n",
            "logs/access_log.1.txt": ("\r\n".join(LINE.format(i=i) for i in range(4, 7)) + "\r\n\r\n  \n").encode(),
            "logs/empty.txt": b"",
            "logs/no_newline.txt": LINE.format(i=8).encode(),
        }
    )
    big = "\n".join(LINE.format(i=i % 10) for i in range(30000)).encode()
    rows = [
        ("good.zip", good),
        ("big.zip", _zip({"logs/access_log.txt": big})),
        ("cut.zip", good[: len(good) // 2]),
        ("crc.zip", _corrupt_member(_zip({"logs/access_log.txt": big}))),
        ("junk.zip", b"not a zip at all"),
    ]
    return rows


def test_made_archives(spark, made_archives, scratch):
    stamp = datetime.datetime(2026, 3, 2, 3, 0)
    frame = pd.DataFrame(
        {"archive_name": [r[0] for r in made_archives], "received_at": [stamp] * 5,
         "content": [r[1] for r in made_archives]}
    )
    df = spark.createDataFrame(frame, "archive_name string, received_at timestamp_ntz, content binary")
    expected, bad = _python_rows(made_archives)
    assert bad == {"cut.zip", "crc.zip", "junk.zip"}
    unpacked = archives.unpack_archives(df, scratch)
    assert spark_rows(archives.scan_zipped_logs(unpacked)) == expected
    assert {r.archive_name for r in unpacked.where("error IS NOT NULL").collect()} == bad
    got_bad = {r.archive_name for r in archives.unreadable_archives(df).collect()}
    assert got_bad == bad
    lines = archives.archive_lines(unpacked).where("archive_name = 'good.zip'").collect()
    members = Counter(r.member_name for r in lines)
    assert members == {"logs/access_log.txt": 3, "logs/access_log.1.txt": 5, "logs/no_newline.txt": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_stored_archives(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    rows = duckdb.sql(
        f"SELECT archive_name, content FROM read_parquet('{tables_dir}/log_archives.parquet')"
    ).fetchall()
    expected, bad = _python_rows(rows)
    assert spark_rows(queries.scan_zipped_logs(spark, tables_dir)) == expected
    assert {r.archive_name for r in queries.list_unreadable_archives(spark, tables_dir).collect()} == bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_job_matches_sql(spark, folder):
    tables_dir = f"{data_dir()}/{folder}"
    rows = duckdb.sql(
        f"SELECT archive_name, content FROM read_parquet('{tables_dir}/log_archives.parquet')"
    ).fetchall()
    expected_rows, _ = _python_rows(rows)
    fields = [list(key[3:]) + [None, None] for key, count in expected_rows.items() for _ in range(count)]
    frame = pd.DataFrame(
        fields,
        columns=["client_ip", "ident", "auth_user", "stamp", "utc_offset", "request", "status",
                 "response_bytes", "referrer", "user_agent"],
        dtype=object,
    )
    con = duckdb.connect()
    con.register("frame", frame)
    con.execute("CREATE TABLE log_fields AS SELECT * REPLACE (CAST(referrer AS VARCHAR) AS referrer, "
                "CAST(user_agent AS VARCHAR) AS user_agent) FROM frame")
    expected = Counter(tuple(normalise(v) for v in r) for r in con.execute(queries.FIELDS_TO_REPORT_SQL).fetchall())
    assert spark_rows(queries.access_log_job_from_archives(spark, tables_dir)) == expected


def test_blocks_hold_whole_numbered_lines(monkeypatch):
    monkeypatch.setattr(archives, "_CHUNK_BYTES", 7)
    text = "one\ntwo\n\na line longer than any chunk é\r\nfive\n\nlast"
    with zipfile.ZipFile(io.BytesIO(_zip({"a.txt": text.encode()}, dirs=()))) as archive:
        blocks = list(archives.member_blocks(archive, archive.infolist()[0]))
    numbered = [(first + n, line) for first, block in blocks for n, line in enumerate(block.split("\n"))]
    assert len(blocks) > 2
    assert numbered == list(enumerate(text.split("\n"), start=1))


def test_spreading_archives_gives_the_same_lines(spark, scratch):
    tables_dir = f"{data_dir()}/sf0.01"
    stored = spark.read.parquet(f"{tables_dir}/log_archives.parquet")
    in_many, in_one = (archives.unpack_archives(stored, f"{scratch}/{n}", partitions=n) for n in (8, 1))
    assert spark_rows(archives.scan_zipped_logs(in_many)) == spark_rows(archives.scan_zipped_logs(in_one))
    assert {r.archive_name for r in archives.unreadable_archives(stored, partitions=8).collect()} == {
        r.archive_name for r in archives.unreadable_archives(stored).collect()
    }
