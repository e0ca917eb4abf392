"""Documents of several pages: the text of each page, and one label for all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.functions.scans import page_images, page_texts
from content_triage.operators.classify import classify
from content_triage.operators.ocr import extract_text
from content_triage.schemas import BENIGN

PAGES = "path string, page int, text string, error string"


def stored_page_texts() -> Callable[[bytes], list[str]]:
    """A recogniser that returns the text which scanners store in the file."""
    return page_texts


def read_pages(files: DataFrame, recogniser: Callable[[], Callable[[bytes], list[str]]] = stored_page_texts) -> DataFrame:
    """(path, page, text, error) for every page of ``files`` (path, modified, imagebytes).

    ``recogniser`` is called once for each task and returns a function from a file's
    bytes to the texts of its pages. If it cannot start, the job fails. A file that
    it cannot read becomes one row with an error. Of rows that share a path, the
    one modified last counts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognise = recogniser()
        for batch in batches:
            rows = []
            for path, data in zip(batch["path"], batch["imagebytes"], strict=True):
                try:
                    texts = recognise(data.as_py() or b"")
                    rows += [(path.as_py(), page, text, None) for page, text in enumerate(texts, 1)]
                except Exception as exc:
                    rows.append((path.as_py(), None, None, f"{type(exc).__name__}: {exc}"))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.string(), pa.int32(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=["path", "page", "text", "error"])

    return latest_files(files).mapInArrow(read, PAGES)


def latest_files(files: DataFrame) -> DataFrame:
    """(path, imagebytes): of rows that share a path, the one modified last. Bytes only
    move for paths that repeat."""
    digest = F.struct("modified", F.xxhash64("imagebytes").alias("digest")).alias("version")
    rows = files.select("path", digest, "imagebytes")
    last = rows.groupBy("path").agg(F.max("version").alias("last"), F.count("*").alias("n")).where("n > 1")
    repeated = rows.join(last, "path").where("version <=> last").dropDuplicates(["path"]).select("path", "imagebytes")
    return rows.join(last, "path", "left_anti").select("path", "imagebytes").unionByName(repeated)


def recognise_pages(files: DataFrame, recogniser) -> DataFrame:
    """(path, page, text, error, recogniser) for every page of ``files`` (path, modified, imagebytes).

    ``recogniser`` is one for images (see :mod:`content_triage.operators.ocr`); it gets
    each page as an image file of its own. Pages are spread over all tasks before they are
    read, so a document of many pages keeps no task busy alone. A damaged page
    gives a row with an error, and so does one that the recogniser can't read.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["imagebytes"], strict=True):
                images, problems = zip(*page_images(data.as_py() or b""), strict=True)
                pages = pa.array(range(1, len(images) + 1), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(images), pa.string()), pages, pa.array(images, pa.binary()), pa.array(problems, pa.string())], names=["filename", "page", "imagebytes", "problem"])

    pages = latest_files(files).mapInArrow(split, "filename string, page int, imagebytes binary, problem string")
    read = extract_text(pages.repartition("filename", "page"), recogniser, keep=("page", "problem"))
    return read.select(F.col("filename").alias("path"), "page", "text", F.coalesce("problem", "error").alias("error"), "recogniser")


def label_documents(pages: DataFrame, ranked: list[tuple[int, str, str]]) -> DataFrame:
    """(path, pages, category, page) for every readable document of ``pages``: the category
    of the first rule that any page matches, and the first page that does."""
    labelled = classify(pages.where("error is null"), "text", ranked)
    # Labelling each rule by its own priority tells which one decided on a page.
    decided = classify(labelled, "text", [(priority, keyword, str(priority)) for priority, keyword, _ in ranked], output="priority")
    match = F.when(F.col("category") != BENIGN, F.struct(F.col("priority").try_cast("int").alias("priority"), "page", "category"))
    found = decided.groupBy("path").agg(F.count("*").cast("int").alias("pages"), F.min(match).alias("first"))
    return found.select("path", "pages", F.coalesce("first.category", F.lit(BENIGN)).alias("category"), "first.page")


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
