"""Pages of scanned documents, and the text that scanners store beside their pixels."""

from __future__ import annotations

import struct
from collections.abc import Iterator

from pyspark import cloudpickle

from content_triage.functions.png import read_png

TIFF_SIGNATURES = (b"II*\0", b"MM\0*")
#: Bytes of one value of each TIFF field type, from type 1.
VALUE_SIZES = (1, 1, 2, 4, 8, 1, 1, 2, 4, 8, 4, 8)
#: TIFF tags: a page's description; where its strips or tiles start and how long they are.
DESCRIPTION = 270
PIXEL_DATA = ((273, 279), (324, 325))


class Tiff:
    """The page directories of a TIFF file."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.order = "<" if data[:2] == b"II" else ">"

    def read(self, layout: str, at: int) -> tuple:
        try:
            return struct.unpack_from(self.order + layout, self.data, at)
        except struct.error as exc:
            raise ValueError("the file ends too early") from exc

    def directories(self) -> Iterator[tuple[int, int]]:
        """Where each page's directory starts, and where it points to the next one."""
        visited: set[int] = set()
        (at,) = self.read("I", 4)
        while at:
            if at in visited:
                raise ValueError("the pages form a circle")
            visited.add(at)
            onward = at + 2 + 12 * self.read("H", at)[0]
            (following,) = self.read("I", onward)
            yield at, onward
            at = following
        if not visited:
            raise ValueError("no pages")

    def fields(self, at: int) -> dict[int, tuple[int, int, int, int]]:
        """(type, count, start, size) of each field of a page, by its tag. Fails if the page
        points beyond the end of the file."""
        fields = {}
        for entry in range(at + 2, at + 2 + 12 * self.read("H", at)[0], 12):
            tag, kind, count = self.read("HHI", entry)
            size = count * VALUE_SIZES[kind - 1] if 1 <= kind <= len(VALUE_SIZES) else 0
            start = entry + 8 if size <= 4 else self.read("I", entry + 8)[0]
            if start + size > len(self.data):
                raise ValueError("a field ends beyond the file")
            fields[tag] = kind, count, start, size
        for places, sizes in PIXEL_DATA:
            if places in fields and sizes in fields:
                parts = zip(self.values(fields, places), self.values(fields, sizes), strict=True)
                if any(start + size > len(self.data) for start, size in parts):
                    raise ValueError("pixels end beyond the file")
        return fields

    def values(self, fields: dict[int, tuple[int, int, int, int]], tag: int, default: int = 0) -> tuple:
        """The whole numbers of a field."""
        if tag not in fields:
            return (default,)
        kind, count, start, _ = fields[tag]
        return self.read(f"{count}{'H' if kind == 3 else 'I'}", start)


def tiff_pages(data: bytes) -> list[str]:
    """The description of each page, empty where a page has none. Fails if a page
    or anything that it points to lies beyond the end of the file."""
    tiff, texts = Tiff(data), []
    for at, _ in tiff.directories():
        _, _, start, size = tiff.fields(at).get(DESCRIPTION, (2, 0, 0, 0))
        texts.append(data[start : start + size].removesuffix(b"\0").decode())
    return texts


def page_images(data: bytes) -> list[tuple[bytes | None, str | None]]:
    """Each page of a scanned document as an image file of its own, or what is wrong with it.

    A page of a TIFF is the same file with that page alone in its directory. Pages after
    a damaged directory can't be found; all others are returned.
    """
    if data[:4] not in TIFF_SIGNATURES:
        return [(data, None)] if data else [(None, "empty file")]
    tiff, pages = Tiff(data), []
    try:
        for at, onward in tiff.directories():
            try:
                tiff.fields(at)
                page = bytearray(data)
                struct.pack_into(tiff.order + "I", page, 4, at)
                struct.pack_into(tiff.order + "I", page, onward, 0)
                pages.append((bytes(page), None))
            except ValueError as exc:
                pages.append((None, f"damaged page: {exc}"))
    except ValueError as exc:
        pages.append((None, f"damaged page: {exc}"))
    return pages


def jpeg_comment(data: bytes) -> str:
    """The first comment of a complete JPEG, or an empty string."""
    if not data.endswith(b"\xff\xd9"):
        raise ValueError("the end marker is missing")
    at = 2
    while data[at] == 0xFF and data[at + 1] not in (0xDA, 0xD9):
        (length,) = struct.unpack_from(">H", data, at + 2)
        if data[at + 1] == 0xFE:
            return data[at + 4 : at + 2 + length].decode()
        at += 2 + length
    return ""


def page_texts(data: bytes) -> list[str]:
    """The stored text of every page of a TIFF, JPEG or PNG, told by its content."""
    if data[:4] in TIFF_SIGNATURES:
        return tiff_pages(data)
    if data[:2] == b"\xff\xd8":
        return [jpeg_comment(data)]
    return [read_png(data).text.get("ocr", "")]


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
