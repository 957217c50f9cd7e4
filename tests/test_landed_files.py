"""Landed-file cases: encodings, quoting, ragged lines, archives, headers, year names."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import types as T

# All file contents below are invented for the test.
HEADER = "tag_number_masked,date_of_infraction,infraction_code,infraction_description,set_fine_amount,time_of_infraction,location1,location2,province"
ROWS = [
    "***00001,20210105,5,PARK É ZONE,30,930,NR,1 KING ST,ON",
    "***00002,20210106,3,STOP HERE,40,1200,AT,2 QUEEN ST,ON",
]


def _csv(lines, newline="\n"):
    return newline.join(lines) + newline


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


FILES = [
    # (resource, path, format, content)
    ("parking-tickets-2021", "landing/a/utf8.csv", "CSV", _csv([HEADER] + ROWS).encode("utf-8")),
    ("parking-tickets-2021", "landing/a/utf16.csv", "csv", _csv([HEADER] + ROWS, "\r\n").encode("utf-16")),
    ("parking-tickets-2021", "landing/a/latin1.csv", None, _csv([HEADER] + ROWS).encode("latin-1")),
    (
        "parking-tickets-2020",
        "landing/b/quotes.csv",
        "CSV",
        _csv([HEADER, '***00003,20200101,5,"A ""T"" B",30,930,NR,1 KING ST,ON']).encode(),
    ),
    (
        "parking-tickets-2019",
        "landing/c/unclosed.csv",
        "CSV",
        _csv([HEADER, '***00004,20190101,5,"OPEN QUOTE,30,930,NR,1 KING ST,ON', "***00005,20190102,5,LATER,30,930,NR,2 KING ST,ON"]).encode(),
    ),
    (
        "parking-tickets-2018",
        "landing/d/ragged.csv",
        "CSV",
        _csv([HEADER, "***00006,20180101,5,LONG,30,930,NR,1 KING ST,ON,EXTRA", "***00007,20180102,5,SHORT", "***00008,,5,NODATE,30,930,NR,1 KING ST,ON"]).encode(),
    ),
    (
        "parking-tickets-2017",
        "landing/e/archive.zip",
        "ZIP",
        _zip(
            {
                "x/a.csv": _csv([HEADER, ROWS[0].replace("2021", "2017")]).encode(),
                "x/b.TXT": _csv([HEADER, ROWS[1].replace("2021", "2017")]).encode(),
                "x/c.000": _csv([HEADER, ROWS[0].replace("2021", "2017").replace("***00001", "***00009")]).encode(),
                "__MACOSX/x/a.csv": b"junk",
                "x/notes.pdf": b"%PDF-1.4",
            }
        ),
    ),
    ("parking-tickets-2016", "landing/f/empty.zip", "zip", _zip({"readme.pdf": b"%PDF"})),
    ("parking-tickets-2016", "landing/f/fine.csv", "CSV", _csv([HEADER, ROWS[0].replace("2021", "2016")]).encode()),
    (
        "parking-tickets-2015",
        "landing/g/one.csv",
        "CSV",
        _csv([HEADER, ROWS[0].replace("2021", "2015")]).encode(),
    ),
    (
        "parking-tickets-2015-extra",
        "landing/g/two.csv",
        "CSV",
        _csv(["Province , Date Of Infraction,TAG NUMBER MASKED", "ON,20150301,***00010"]).encode(),
    ),
    ("parking-tickets-2014", "landing/h/header.csv", "CSV", _csv([HEADER]).encode()),
    ("parking-tickets-2013", "landing/i/nodate.csv", "CSV", _csv(["tag_number_masked,province", "***1,ON"]).encode()),
    ("tickets_2012", "landing/j/x.csv", "CSV", _csv([HEADER, ROWS[0]]).encode()),
    ("readme", "landing/k/x.csv", "CSV", _csv([HEADER, ROWS[0]]).encode()),
]

SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


@pytest.fixture(scope="module")
def landed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    stamp = dt.datetime(2024, 1, 1)
    rows = [(i + 1, r, p, f, stamp, len(c), bytearray(c)) for i, (r, p, f, c) in enumerate(FILES)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/landed_files.parquet")
    return folder


def _file_id(path: str) -> int:
    return next(i + 1 for i, f in enumerate(FILES) if f[1] == path)


def test_headers_keep_their_names_apart(spark, landed_dir):
    from parkledger.plans.steps import normalize_headers

    headers = {r["file_id"]: r["columns"] for r in normalize_headers(spark, landed_dir).collect() if r["member"] is None}
    assert headers[_file_id("landing/g/two.csv")] == ["province", "date_of_infraction", "tag_number_masked"]
