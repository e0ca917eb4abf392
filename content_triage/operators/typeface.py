"""Reading pages that are printed in a fixed grid, by the shapes of their letters.

Terminals, line printers and many form scanners print each letter into a cell of
one size. Some of their pages carry the printed text as well, and these teach
which shape stands for which letter. Every other page can then be read from
its pixels alone.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from content_triage.functions.scans import TIFF_SIGNATURES, Tiff, page_images, page_texts
from content_triage.operators.ocr import UnreadableImage

#: TIFF tags of a page's size, compression and colours.
WIDTH, HEIGHT, BITS, COMPRESSION, COLOURS, STRIPS, STRIP_SIZES = 256, 257, 258, 259, 262, 273, 279


@dataclass(frozen=True)
class Grid:
    """Where the first letter's cell begins on a page and how large each is, in pixels."""

    left: int = 16
    top: int = 16
    width: int = 12
    height: int = 22

    def cells(self, ink: np.ndarray) -> np.ndarray:
        """The pixels of each cell, as an array of lines, columns and packed bits."""
        ink = ink[self.top :, self.left :]
        lines, columns = -(-ink.shape[0] // self.height), -(-ink.shape[1] // self.width)
        whole = np.zeros((lines * self.height, columns * self.width), np.uint8)
        whole[: ink.shape[0], : ink.shape[1]] = ink
        cells = whole.reshape(lines, self.height, columns, self.width).swapaxes(1, 2)
        return np.packbits(cells.reshape(lines, columns, -1), axis=2)


def page_ink(image: bytes) -> np.ndarray:
    """1 where a page is printed, 0 where it is blank. Black-and-white TIFFs are decoded
    here if stored plainly or deflated, and all else by Pillow."""
    if image[:4] in TIFF_SIGNATURES:
        tiff = Tiff(image)
        fields = tiff.fields(next(tiff.directories())[0])
        width, height, bits, compression, colours = (tiff.values(fields, tag, 1)[0] for tag in (WIDTH, HEIGHT, BITS, COMPRESSION, COLOURS))
        if bits == 1 and compression in (1, 8, 32946):
            strips = zip(tiff.values(fields, STRIPS), tiff.values(fields, STRIP_SIZES), strict=True)
            parts = [image[start : start + size] for start, size in strips]
            try:
                packed = b"".join(parts if compression == 1 else map(zlib.decompress, parts))
                rows = np.frombuffer(packed, np.uint8).reshape(height, -1)
            except (zlib.error, ValueError) as exc:
                raise UnreadableImage(f"damaged pixels: {exc}") from exc
            # Colours: 0 means that zero is white, 1 that it is black.
            return np.unpackbits(rows, axis=1)[:, :width] ^ np.uint8(colours)
    try:
        from PIL import Image
    except ImportError as exc:
        raise UnreadableImage("this kind of image needs Pillow") from exc
    try:
        return (np.asarray(Image.open(io.BytesIO(image)).convert("L")) < 128).astype(np.uint8)
    except (OSError, SyntaxError, ValueError) as exc:
        raise UnreadableImage(str(exc)) from exc


class TypefaceRecogniser:
    """Reads each cell as the letter whose known shape differs in the fewest pixels."""

    name = "typeface"

    def __init__(self, letters: dict[bytes, str], grid: Grid = Grid()) -> None:
        self.letters, self.grid = letters, grid
        self.version = f"{zlib.crc32(repr((grid, sorted(letters.items()))).encode()):08x}"

    def __call__(self) -> Callable[[bytes], str]:
        known = dict(self.letters)
        if not known:
            raise RuntimeError("the typeface has no letters")
        shapes = np.frombuffer(b"".join(self.letters), np.uint8).reshape(len(self.letters), -1)
        letters = list(self.letters.values())

        def letter(cell: bytes) -> str:
            if cell not in known:
                differing = np.bitwise_count(shapes ^ np.frombuffer(cell, np.uint8)).sum(axis=1)
                return letters[int(differing.argmin())]
            return known[cell]

        def recognise(image: bytes) -> str:
            cells = self.grid.cells(page_ink(image))
            return "\n".join("".join(letter(cell.tobytes()) for cell in line).rstrip() for line in cells).rstrip()

        return recognise


def learn_typeface(files: DataFrame, grid: Grid = Grid(), most: int = 10_000) -> TypefaceRecogniser:
    """A recogniser that knows the ``most`` frequent shapes of the pages in ``files`` which
    carry their text. Each shape stands for the letter that it was printed for most often."""

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[bytes, str]] = Counter()
        for batch in batches:
            for data in batch["imagebytes"].to_pylist():
                try:
                    texts = page_texts(data or b"")
                    inks = [page_ink(image) for image, _ in page_images(data)]
                except (ValueError, IndexError, struct.error):
                    continue  # Damaged, or without pixels that can be decoded: nothing to learn here.
                for text, ink in zip(texts, inks, strict=True):
                    for line, cells in zip(text.split("\n"), grid.cells(ink)):
                        seen.update((cell.tobytes(), letter) for letter, cell in zip(line, cells))
        shape, letter = zip(*seen, strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(shape, pa.binary()), pa.array(letter, pa.string()), pa.array(seen.values(), pa.int64())], names=["shape", "letter", "n"])

    counts = files.select("imagebytes").mapInArrow(shapes, "shape binary, letter string, n long").groupBy("shape", "letter").agg(F.sum("n").alias("n"))
    best = counts.groupBy("shape").agg(F.max_by("letter", F.struct("n", "letter")).alias("letter"), F.sum("n").alias("n"))
    return TypefaceRecogniser({bytes(r.shape): r.letter for r in best.orderBy(F.desc("n"), "shape").limit(most).collect()}, grid)


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
