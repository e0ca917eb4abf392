"""A small PNG reader for Python workers.

It checks that a file is a complete PNG (signature, chunks whose lengths and
CRCs agree, ending in ``IEND``), reads the header and the text chunks. It
does not decompress pixels. The module is pickled by value, so executors need
no install of this package to run it.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass, field

from pyspark import cloudpickle

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels and Spark image-schema mode (OpenCV type code) of each PNG colour
# type, as Spark's image source reports a decoded 8-bit image:
# greyscale -> 1 channel, CV_8UC1 (0); colour or palette -> 3, CV_8UC3 (16);
# anything with alpha -> 4, CV_8UC4 (24).
COLOUR_TYPE_CHANNELS = {0: (1, 0), 2: (3, 16), 3: (3, 16), 4: (4, 24), 6: (4, 24)}


class PngError(ValueError):
    """The bytes are not a complete PNG. Messages start with the kind of
    failure ('empty file', 'not a PNG signature', 'truncated', 'bad CRC',
    'no IEND chunk', 'trailing data'), then a colon and the detail."""

    damaged_image = True


@dataclass
class Png:
    width: int = -1
    height: int = -1
    bit_depth: int = -1
    colour_type: int = -1
    text: dict[str, str] = field(default_factory=dict)

    @property
    def channels_and_mode(self) -> tuple[int, int]:
        return COLOUR_TYPE_CHANNELS.get(self.colour_type, (-1, -1))


def _itxt(data: bytes) -> tuple[str, str]:
    keyword, rest = data.split(b"\x00", 1)
    compressed, _method = rest[0], rest[1]
    rest = rest[2:]
    _language, rest = rest.split(b"\x00", 1)
    _translated, rest = rest.split(b"\x00", 1)
    if compressed:
        rest = zlib.decompress(rest)
    return keyword.decode("latin-1"), rest.decode("utf-8", errors="replace")


def _text(data: bytes) -> tuple[str, str]:
    keyword, rest = data.split(b"\x00", 1)
    return keyword.decode("latin-1"), rest.decode("latin-1")


def _ztxt(data: bytes) -> tuple[str, str]:
    keyword, rest = data.split(b"\x00", 1)
    return keyword.decode("latin-1"), zlib.decompress(rest[1:]).decode("latin-1")


def read_png(data: bytes | None) -> Png:
    """Parse ``data``; raise :class:`PngError` unless it is a complete PNG.

    ``Png.text`` maps keywords of ``iTXt`` chunks (UTF-8) to their text; the
    first chunk with a keyword wins. ``tEXt``/``zTXt`` chunks are read as
    Latin-1 under the key ``'<keyword>:latin-1'``.
    """
    if data is None:
        raise PngError("no content")
    data = bytes(data)
    if not data:
        raise PngError("empty file")
    if not data.startswith(PNG_SIGNATURE):
        raise PngError("not a PNG signature")
    png = Png()
    offset = len(PNG_SIGNATURE)
    end = len(data)
    seen_end = False
    while offset < end:
        if end - offset < 12:
            raise PngError(f"truncated: chunk header at byte {offset}")
        (length,) = struct.unpack_from(">I", data, offset)
        kind = data[offset + 4 : offset + 8]
        body_start = offset + 8
        body_end = body_start + length
        if body_end + 4 > end:
            raise PngError(f"truncated: chunk {kind!r} at byte {offset} runs past the end of the file")
        body = data[body_start:body_end]
        (crc,) = struct.unpack_from(">I", data, body_end)
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError(f"bad CRC: chunk {kind!r} at byte {offset}")
        offset = body_end + 4
        if kind == b"IHDR" and length >= 13:
            png.width, png.height, png.bit_depth, png.colour_type = struct.unpack_from(">IIBB", body, 0)
        elif kind in (b"iTXt", b"tEXt", b"zTXt"):
            try:
                if kind == b"iTXt":
                    key, value = _itxt(body)
                else:
                    key, value = (_text if kind == b"tEXt" else _ztxt)(body)
                    key = f"{key}:latin-1"
            except (ValueError, IndexError, zlib.error):
                continue
            png.text.setdefault(key, value)
        elif kind == b"IEND":
            seen_end = True
            break
    if not seen_end:
        raise PngError("no IEND chunk")
    if offset != end:
        raise PngError(f"trailing data: {end - offset} bytes after IEND")
    return png


def make_png(width: int, height: int, text: dict[str, str] | None = None, colour_type: int = 0) -> bytes:
    """A valid PNG of one flat grey image, with ``text`` as ``iTXt`` chunks."""

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    channels = {0: 1, 2: 3, 4: 2, 6: 4}.get(colour_type, 1)
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    rows = b"".join(b"\x00" + b"\x80" * (width * channels) for _ in range(height))
    out = [PNG_SIGNATURE, chunk(b"IHDR", header)]
    for key, value in (text or {}).items():
        out.append(chunk(b"iTXt", key.encode("latin-1") + b"\x00\x00\x00\x00\x00" + value.encode("utf-8")))
    out.append(chunk(b"IDAT", zlib.compress(rows)))
    out.append(chunk(b"IEND", b""))
    return b"".join(out)


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
