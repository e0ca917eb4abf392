"""Scanned documents of several pages."""

import struct
from datetime import datetime

import pytest

from content_triage.functions.scans import page_texts
from content_triage.operators import scans
from content_triage.plans import dataset


def tiff(texts, order="<"):
    """A TIFF of pages that hold nothing but a description of four bytes or more, made
    up for the tests."""
    data = (b"II" if order == "<" else b"MM") + struct.pack(order + "HI", 42, 8)
    for left, text in zip(range(len(texts) - 1, -1, -1), texts, strict=True):
        body = text.encode() + b"\0"
        start = len(data) + 18
        data += struct.pack(order + "HHHIII", 1, 270, 2, len(body), start, start + len(body) if left else 0) + body
    return data


def jpeg(text):
    body = text.encode()
    return b"\xff\xd8\xff\xfe" + struct.pack(">H", len(body) + 2) + body + b"\xff\xd9"


def test_page_texts():
    for order in "<>":
        assert page_texts(tiff(["first\npage", "zweite Säite"], order)) == ["first\npage", "zweite Säite"]
    assert page_texts(jpeg("naïve\ntext")) == ["naïve\ntext"]
    for broken in (b"", b"random", tiff(["first page", "second page"])[:-4], jpeg("text")[:-1]):
        with pytest.raises(ValueError):
            page_texts(broken)


def test_labels_name_the_deciding_page(spark):
    day = datetime(2020, 1, 1)
    files = [("a", day, tiff(["a storm", "the flood", "FLOODS again"])), ("b", day, jpeg("nothing")), ("c", day, b""), ("d", day, None), ("e", day, tiff(["flo\nod", "stormy"]))]
    pages = scans.read_pages(spark.createDataFrame([*files, files[0]], "path string, modified timestamp, imagebytes binary"))
    assert {r.path for r in pages.where("error is not null").collect()} == {"c", "d"}
    found = scans.label_documents(pages, [(1, "flood", "Water"), (2, "storm", "Wind")])
    assert {tuple(r) for r in found.collect()} == {("a", 3, "Water", 2), ("b", 1, "Unknown", None), ("e", 2, "Wind", 2)}


def test_a_recogniser_that_cannot_start_fails_the_job(spark, data_dir):
    def broken():
        raise RuntimeError("no engine")

    with pytest.raises(Exception, match="no engine"):
        dataset.read_scans(spark, f"{data_dir}/sf0.001", broken)


def test_scanned_documents_of_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = {r.path: bytes(r.imagebytes) for r in spark.read.parquet(f"{folder}/scanned_documents.parquet").collect()}
    pages = dataset.read_scans(spark, folder).collect()
    assert {r.path for r in pages} == set(rows)
    # A page's text is in its file as it stands, unless a PNG compresses it.
    assert all(r.text.encode() in rows[r.path] for r in pages if r.text and not rows[r.path].startswith(b"\x89PNG"))
    assert dataset.triage_scans(spark, folder).count() == len({r.path for r in pages if r.error is None})
