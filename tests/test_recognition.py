"""Reading scanned pages from their pixels, and moving to another recogniser."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from content_triage.functions.png import make_png
from content_triage.functions.scans import Tiff, page_images
from content_triage.operators import scans, typeface
from content_triage.operators.ocr import EmbeddedTextRecogniser
from content_triage.plans import dataset, jobs
from content_triage.schemas import IMAGE_SOURCES, LISTING
from content_triage.sources.tables import read_table
from tests.test_scans import tiff

DAY = datetime(2020, 1, 1)


class Descriptions:
    """Stands for an engine: returns the description of the only page that it gets."""

    name, version = "descriptions", "2"

    def __call__(self):
        def recognise(image):
            tiff_file = Tiff(image)
            ((at, _),) = tiff_file.directories()
            _, _, start, size = tiff_file.fields(at)[270]
            return image[start : start + size - 1].decode()

        return recognise


@pytest.mark.parametrize("order", "<>")
def test_an_engine_gets_every_page_and_damaged_ones_become_errors(spark, order):
    pages = ["first page", "second page", "third page"]
    whole = tiff(pages, order)
    cut = whole[:-4]
    rows = [("a", DAY, whole), ("b", DAY, cut), ("c", DAY, b""), ("d", DAY, None), ("a", datetime(2019, 1, 1), b"older")]
    files = spark.createDataFrame(rows, "path string, modified timestamp, imagebytes binary")
    found = {(r.path, r.page): (r.text, bool(r.error), r.recogniser) for r in scans.recognise_pages(files, Descriptions()).collect()}
    good = {("a", n): (text, False, "descriptions 2") for n, text in enumerate(pages, 1)}
    good |= {("b", n): (text, False, "descriptions 2") for n, text in enumerate(pages[:2], 1)}
    assert found == good | {(path, page): (None, True, "descriptions 2") for path, page in (("b", 3), ("c", 1), ("d", 1))}


def test_pages_without_a_way_to_the_next_one():
    data = bytearray(tiff(["first page", "second page"]))
    data[22:26] = b"\xff\xff\xff\x7f"
    (first, problem), (rest, lost) = page_images(bytes(data))
    assert first and not problem and not rest and lost


def test_pixels_read_as_the_stored_text(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    read = dataset.recognise_scans(spark, folder).where("error is null")
    stored = dataset.read_scans(spark, folder).where("error is null").withColumnRenamed("text", "stored")
    pairs = read.join(stored, ["path", "page"]).collect()
    assert len(pairs) > 20
    for r in pairs:
        assert r.text == "\n".join(line.rstrip() for line in r.stored.split("\n")).rstrip()


def test_smudged_letters_read_as_the_nearest_shape():
    grid = typeface.Grid(left=0, top=0, width=4, height=4)
    shapes = {"I": np.tile([0, 1, 0, 0], (4, 1)), "-": np.repeat([0, 1, 0, 0], 4).reshape(4, 4), " ": np.zeros((4, 4))}
    letters = {grid.cells(ink.astype(np.uint8)).tobytes(): letter for letter, ink in shapes.items()}
    ink = np.hstack([shapes["I"], shapes[" "], shapes["-"]]).astype(np.uint8)
    ink[0, 11] = 1
    image = b"II*\0" + tiff_of(ink)
    assert typeface.TypefaceRecogniser(letters, grid)()(image) == "I -"


def tiff_of(ink):
    """The rest of a plain black-and-white TIFF."""
    rows = np.packbits(ink, axis=1).tobytes()
    fields = [(256, ink.shape[1]), (257, ink.shape[0]), (258, 1), (259, 1), (262, 0), (273, 8 + 2 + 7 * 12 + 4), (279, len(rows))]
    entries = b"".join(int(x).to_bytes(n, "little") for tag, value in fields for x, n in ((tag, 2), (4, 2), (1, 4), (value, 4)))
    return (8).to_bytes(4, "little") + len(fields).to_bytes(2, "little") + entries + bytes(4) + rows


class Newer(EmbeddedTextRecogniser):
    """Reads as before, but counts the images in a folder."""

    version = "2"

    def __init__(self, folder):
        super().__init__()
        self.folder = folder

    def __call__(self):
        recognise, folder = super().__call__(), self.folder

        def counting(data):
            import uuid

            open(f"{folder}/{uuid.uuid4()}", "w").close()
            return recognise(data)

        return counting


def test_another_recogniser_reads_every_image_once(spark, tmp_path):
    sources = spark.createDataFrame([("a", "file:/in/a", 1, "scan")], IMAGE_SOURCES)
    data = {"x": make_png(1, 1, {"ocr": "a storm"}), "y": make_png(1, 1, {"ocr": "calm"}), "z": b"broken"}
    listing = spark.createDataFrame([(f"file:/in/a/{k}", DAY, len(v), v) for k, v in data.items()], LISTING)
    images, text, results, errors = (str(tmp_path / name) for name in ("images", "text", "results", "errors"))
    jobs.ingest_images(listing, sources, images, buckets=2)
    jobs.refresh_image_text(spark, images, text)
    jobs.enrich_images(spark, text, [(1, "calm", "Old")], results, errors)

    (tmp_path / "read").mkdir()
    switch = (spark, images, text, [(1, "storm", "Wind")], results, errors, Newer(str(tmp_path / "read")))
    assert {tuple(r) for r in jobs.switch_recogniser(*switch).collect()} == {("x", "Unknown", "Wind"), ("y", "Old", "Unknown"), ("z", None, None)}
    assert len(list((tmp_path / "read").iterdir())) == 3
    assert {tuple(r) for r in jobs.switch_recogniser(*switch).collect()} == {("x", "Wind", "Wind"), ("y", "Unknown", "Unknown"), ("z", None, None)}
    assert len(list((tmp_path / "read").iterdir())) == 3
    for table in (text, errors):
        assert {r.recogniser for r in read_table(spark, table).select(F.col("recogniser")).collect()} == {"embedded text 2"}
