"""Per-row image helpers used inside Arrow-batched Spark tasks.

No imaging library is assumed on the executors, so this module carries the
little that the service needs: a strict well-formedness probe for PNG, JPEG,
GIF and BMP bodies (size and channels, or a failure), a PNG pixel decoder for
8-bit images, and a PNG encoder.  Spark partitions the rows; these functions
only ever see one body at a time.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type (grey, RGB, palette, grey+alpha, RGBA).
_PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Allowed bit depths per PNG colour type.
_PNG_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class ImageError(ValueError):
    """The bytes are not a complete image."""


def _png_chunks(data: bytes):
    if not data.startswith(PNG_SIGNATURE):
        raise ImageError("not png")
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise ImageError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
        end = pos + 12 + length
        if end > len(data):
            raise ImageError("truncated chunk")
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise ImageError("bad crc")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _png_parts(data: bytes):
    header = None
    palette = None
    transparency = False
    idat = []
    for ctype, body in _png_chunks(data):
        if header is None:
            if ctype != b"IHDR" or len(body) != 13:
                raise ImageError("missing header")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = body
        elif ctype == b"tRNS":
            transparency = True
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise ImageError("no image data")
    width, height, depth, ctype, compression, filtering, interlace = header
    if width == 0 or height == 0 or ctype not in _PNG_SAMPLES or depth not in _PNG_DEPTHS[ctype]:
        raise ImageError("bad header")
    if compression != 0 or filtering != 0 or interlace not in (0, 1):
        raise ImageError("bad header")
    if ctype == 3 and palette is None:
        raise ImageError("missing palette")
    return header, palette, transparency, b"".join(idat)


def _row_bytes(width: int, depth: int, ctype: int) -> int:
    return (width * _PNG_SAMPLES[ctype] * depth + 7) // 8


def _expected_raw_length(width: int, height: int, depth: int, ctype: int, interlace: int) -> int:
    if not interlace:
        return height * (1 + _row_bytes(width, depth, ctype))
    total = 0
    for x0, y0, dx, dy in _ADAM7:
        pw = (width - x0 + dx - 1) // dx
        ph = (height - y0 + dy - 1) // dy
        if pw and ph:
            total += ph * (1 + _row_bytes(pw, depth, ctype))
    return total


def _inflate(stream: bytes, expected: int) -> bytes:
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(stream, expected + 1)
    except zlib.error as exc:
        raise ImageError("bad deflate stream") from exc
    if len(raw) != expected or not inflater.eof:
        raise ImageError("image data incomplete")
    return raw


def _png_channels(ctype: int, transparency: bool) -> int:
    if ctype == 0:
        return 1
    if ctype in (4, 6):
        return 4
    return 4 if transparency else 3


def _probe_png(data: bytes):
    (width, height, depth, ctype, _, _, interlace), _, transparency, stream = _png_parts(data)
    _inflate(stream, _expected_raw_length(width, height, depth, ctype, interlace))
    return width, height, _png_channels(ctype, transparency)


def _probe_jpeg(data: bytes):
    if not data.startswith(b"\xff\xd8") or not data.rstrip(b"\x00").endswith(b"\xff\xd9"):
        raise ImageError("not a complete jpeg")
    pos = 2
    while pos + 4 <= len(data):
        if data[pos] != 0xFF:
            raise ImageError("bad marker")
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            pos += 2
            continue
        (length,) = struct.unpack(">H", data[pos + 2 : pos + 4])
        if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            if pos + 10 > len(data):
                raise ImageError("truncated frame header")
            height, width = struct.unpack(">HH", data[pos + 5 : pos + 9])
            channels = data[pos + 9]
            if width == 0 or height == 0 or channels not in (1, 3, 4):
                raise ImageError("bad frame header")
            return width, height, channels
        pos += 2 + length
    raise ImageError("no frame header")


def _probe_gif(data: bytes):
    if data[:6] not in (b"GIF87a", b"GIF89a") or len(data) < 14 or not data.endswith(b"\x3b"):
        raise ImageError("not a complete gif")
    width, height = struct.unpack("<HH", data[6:10])
    if width == 0 or height == 0:
        raise ImageError("bad gif size")
    return width, height, 3


def _probe_bmp(data: bytes):
    if len(data) < 30 or not data.startswith(b"BM"):
        raise ImageError("not bmp")
    size, _, offset, header = struct.unpack("<IIII", data[2:18])
    if size > len(data) or offset > len(data) or header < 12:
        raise ImageError("truncated bmp")
    if header == 12:
        width, height, _, bits = struct.unpack("<HHHH", data[18:26])
    else:
        width, height, _, bits = struct.unpack("<iiHH", data[18:30])
    if width <= 0 or height == 0:
        raise ImageError("bad bmp size")
    return width, abs(height), 4 if bits == 32 else 3


def probe_image(data: bytes | None):
    """(width, height, channels) for a complete image, else None."""
    if not data:
        return None
    try:
        if data.startswith(PNG_SIGNATURE):
            return _probe_png(data)
        if data.startswith(b"\xff\xd8"):
            return _probe_jpeg(data)
        if data.startswith(b"GIF8"):
            return _probe_gif(data)
        if data.startswith(b"BM"):
            return _probe_bmp(data)
    except (ImageError, struct.error):
        return None
    return None


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds = rows[:, 0]
    if not kinds.any():
        return rows[:, 1:].copy()
    out = np.empty((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        kind = kinds[y]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            pad = (-stride) % bpp
            work = np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp)
            cur = np.cumsum(work, axis=0, dtype=np.uint8).reshape(-1)[:stride]
        elif kind == 2:
            cur = line + prev
        elif kind in (3, 4):
            cur = bytearray(stride)
            up = prev.tolist()
            src = line.tolist()
            for i in range(stride):
                a = cur[i - bpp] if i >= bpp else 0
                b = up[i]
                if kind == 3:
                    cur[i] = (src[i] + ((a + b) >> 1)) & 0xFF
                else:
                    c = up[i - bpp] if i >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                    cur[i] = (src[i] + pred) & 0xFF
            cur = np.frombuffer(bytes(cur), dtype=np.uint8)
        else:
            raise ImageError("bad filter")
        out[y] = cur
        prev = out[y]
    return out


def decode_png(data: bytes) -> np.ndarray:
    """Pixels of a non-interlaced PNG as uint8 (height, width, channels).

    Grey stays one channel, palette images become RGB (RGBA with
    transparency), grey+alpha becomes RGBA, 16-bit samples keep their high byte.
    """
    (width, height, depth, ctype, _, _, interlace), palette, transparency, stream = _png_parts(data)
    if interlace:
        raise ImageError("interlaced png is not supported for pixel access")
    raw = _inflate(stream, _expected_raw_length(width, height, depth, ctype, 0))
    samples = _PNG_SAMPLES[ctype]
    stride = _row_bytes(width, depth, ctype)
    bpp = max(1, samples * depth // 8)
    rows = _unfilter(raw, height, stride, bpp)
    if depth == 16:
        pix = rows.reshape(height, width, samples, 2)[..., 0]
    elif depth == 8:
        pix = rows.reshape(height, width, samples)
    else:
        bits = np.unpackbits(rows, axis=1)[:, : width * depth].reshape(height, width, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
        values = (bits * weights).sum(axis=2).astype(np.uint16)
        if ctype == 0:
            values = values * (255 // ((1 << depth) - 1))
        pix = values.astype(np.uint8)[..., None]
    if ctype == 3:
        table = np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3)
        pix = table[np.minimum(pix[..., 0], len(table) - 1)]
    if ctype == 4:
        grey, alpha = pix[..., 0], pix[..., 1]
        pix = np.stack([grey, grey, grey, alpha], axis=2)
    return np.ascontiguousarray(pix)


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


def encode_png(pixels: np.ndarray, level: int = 6) -> bytes:
    """PNG bytes for uint8 pixels shaped (h, w) or (h, w, 1|2|3|4)."""
    if pixels.ndim == 2:
        pixels = pixels[..., None]
    height, width, channels = pixels.shape
    ctype = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    rows = np.ascontiguousarray(pixels, dtype=np.uint8).reshape(height, width * channels)
    raw = np.concatenate([np.zeros((height, 1), np.uint8), rows], axis=1).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, ctype, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw, level)) + _chunk(b"IEND", b"")
