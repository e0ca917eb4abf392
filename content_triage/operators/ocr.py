"""Reading the printed text of stored images, on the executors.

A *recogniser factory* is a picklable callable returning a recogniser; the
factory runs once per Python worker batch iterator (so models or processes
start once per partition, not per image), and the recogniser maps the
bytes of an image file, whatever its format, to text.

A recogniser that cannot start fails its task and so the whole job, instead of
turning every image into an error row. It need not be installed on the Spark
driver. Files that the recogniser cannot read become error rows; one bad file never
stops the others.

A factory's ``name`` and ``version`` are stored with each text, so that another
recogniser, or a newer one, reads the images again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from content_triage.functions.png import PngError, read_png


class UnreadableImage(ValueError):
    """The image itself is damaged, so that trying again won't help."""

    damaged_image = True


class EmbeddedTextRecogniser:
    """Returns the text layer that scanners store in the image: the ``iTXt``
    chunk with keyword ``ocr`` (UTF-8, line breaks kept), or ``''`` if none. Only
    complete PNG files can be read."""

    name, version = "embedded text", "1"

    def __init__(self, keyword: str = "ocr") -> None:
        self.keyword = keyword

    def __call__(self) -> Callable[[bytes], str]:
        keyword = self.keyword

        def recognise(data: bytes) -> str:
            return read_png(data).text.get(keyword, "")

        return recognise


class TesseractRecogniser:
    """Optical character recognition with Tesseract (default settings, no
    preprocessing). Needs Pillow, pytesseract and the tesseract binary on every
    executor. Name its ``version`` to have images read again after an update."""

    name = "tesseract"

    def __init__(self, version: str = "") -> None:
        self.version = version

    def __call__(self) -> Callable[[bytes], str]:
        import io
        import shutil

        try:
            import pytesseract
            from PIL import Image
        except ImportError as exc:
            raise RuntimeError("TesseractRecogniser needs Pillow and pytesseract") from exc
        if shutil.which("tesseract") is None:
            raise RuntimeError("TesseractRecogniser needs the tesseract binary on PATH")

        def recognise(data: bytes) -> str:
            try:
                image = Image.open(io.BytesIO(data))
                image.load()
            except (OSError, SyntaxError, ValueError) as exc:
                raise UnreadableImage(str(exc)) from exc
            return pytesseract.image_to_string(image)

        return recognise


#: Starts the errors that may pass, unlike those of damaged files.
RECOGNISER_FAILED = "recogniser failed"

TEXT_RESULT = StructType([StructField("text", StringType()), StructField("error", StringType())])

METADATA = StructType(
    [
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("n_channels", IntegerType()),
        StructField("mode", IntegerType()),
    ]
)


def recogniser_label(factory) -> str:
    """The name and version of a recogniser, as stored with the texts that it read."""
    name = getattr(factory, "name", None) or getattr(factory, "__name__", type(factory).__name__)
    return f"{name} {getattr(factory, 'version', '')}".strip()


def _read_text_udf(factory):
    @pandas_udf(TEXT_RESULT)
    def read_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        recognise = factory()
        for contents in batches:
            texts, errors = [], []
            for data in contents:
                try:
                    texts.append(recognise(bytes(data)))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    # Told by a mark, since a worker may know an exception's class twice:
                    # from the installed package and from the code sent along.
                    if getattr(exc, "damaged_image", False):
                        errors.append(f"unreadable image: {exc}")
                    else:
                        errors.append(f"{RECOGNISER_FAILED}: {type(exc).__name__}: {exc}")
            yield pd.DataFrame({"text": texts, "error": errors})

    # Marked non-deterministic so the optimizer never evaluates it twice
    # (once per struct field) or moves a filter across it: reading an image
    # is the expensive step and must run once per file.
    return read_text.asNondeterministic()


@pandas_udf(METADATA)
def _image_header(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for contents in batches:
        rows = []
        for data in contents:
            try:
                png = read_png(data)
                channels, mode = png.channels_and_mode
                if png.width < 0 or channels < 0:
                    rows.append((-1, -1, -1, -1))
                else:
                    rows.append((png.height, png.width, channels, mode))
            except PngError:
                rows.append((-1, -1, -1, -1))
        yield pd.DataFrame(rows, columns=["height", "width", "n_channels", "mode"], dtype="int32")


def extract_text(images: DataFrame, recogniser=None, keep: tuple[str, ...] = ("modified", "digest")) -> DataFrame:
    """(filename, text, error, recogniser, *keep) for every image of ``images``.

    ``text`` is NULL exactly when ``error`` is set. Only the bytes travel to
    Python; the other columns stay in the JVM.
    """
    factory = recogniser if recogniser is not None else EmbeddedTextRecogniser()
    read_text = _read_text_udf(factory)
    keep = tuple(c for c in keep if c in images.columns)
    return images.select("filename", read_text(F.col("imagebytes")).alias("r"), *keep).select(
        "filename", "r.text", "r.error", F.lit(recogniser_label(factory)).alias("recogniser"), *keep
    )


def image_metadata(images: DataFrame) -> DataFrame:
    """(filename, height, width, n_channels, mode) from each image's PNG header;
    -1 in all four for files that are not complete PNGs."""
    header = _image_header.asNondeterministic()
    return images.select("filename", header(F.col("imagebytes")).alias("m")).select(
        "filename", "m.height", "m.width", "m.n_channels", "m.mode"
    )


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
