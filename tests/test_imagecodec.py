"""PNG probe, decode and encode, including every row filter."""

import struct
import zlib

import numpy as np

from phototags.functions import imagecodec as ic


def _png_with_filters(pixels: np.ndarray, filters):
    """Encode with the given filter type per row (a plain encoder written for the test)."""
    h, w, c = pixels.shape
    bpp = c
    raw = bytearray()
    prev = np.zeros(w * c, dtype=np.int32)
    for y in range(h):
        row = pixels[y].reshape(-1).astype(np.int32)
        f = filters[y % len(filters)]
        out = []
        for i in range(len(row)):
            a = row[i - bpp] if i >= bpp else 0
            b = prev[i]
            cc = prev[i - bpp] if i >= bpp else 0
            if f == 0:
                p = 0
            elif f == 1:
                p = a
            elif f == 2:
                p = b
            elif f == 3:
                p = (a + b) // 2
            else:
                pe = a + b - cc
                pa, pb, pc = abs(pe - a), abs(pe - b), abs(pe - cc)
                p = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
            out.append((row[i] - p) & 0xFF)
        raw.append(f)
        raw.extend(out)
        prev = row
    ctype = {1: 0, 3: 2, 4: 6}[c]

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)

    hdr = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return ic.PNG_SIGNATURE + chunk(b"IHDR", hdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def test_round_trip_and_probe():
    rng = np.random.default_rng(3)
    for c in (1, 3, 4):
        pix = rng.integers(0, 256, size=(7, 5, c), dtype=np.uint8)
        data = ic.encode_png(pix)
        assert ic.probe_image(data) == (5, 7, c)
        assert np.array_equal(ic.decode_png(data), pix)


def test_all_filters_decode():
    rng = np.random.default_rng(4)
    pix = rng.integers(0, 256, size=(10, 6, 3), dtype=np.uint8)
    data = _png_with_filters(pix, [0, 1, 2, 3, 4])
    assert np.array_equal(ic.decode_png(data), pix)


def test_truncated_and_foreign_bodies_are_not_images():
    data = ic.encode_png(np.zeros((4, 4, 3), np.uint8))
    assert ic.probe_image(data[:-5]) is None
    assert ic.probe_image(data[: len(data) // 2]) is None
    assert ic.probe_image(b"<html><body>not found</body></html>") is None
    assert ic.probe_image(b"") is None
    assert ic.probe_image(None) is None
    corrupt = bytearray(data)
    corrupt[40] ^= 0xFF
    assert ic.probe_image(bytes(corrupt)) is None
