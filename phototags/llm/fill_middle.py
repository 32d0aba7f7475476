"""Fill-in-the-middle training texts, cut from texts that are kept as seekable compressed frames.

A packed text is a run of independent zstandard frames and an index of the units (a run of ASCII letters or any
other single character), characters and bytes before each. The index lies in a frame that decompressors skip,
so any zstandard tool reads the whole as the plain text. To cut a text at a unit, only the frame that holds the
unit is decompressed; outputs and digests stream the frames in order. However long a text is, it costs a few
frames of memory beside its packed form.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a frame.
FRAME = 1 << 16
#: The magic number of frames that decompressors skip.
SKIPPED = 0x184D2A50
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
PACKED = "doc_id long, packed binary"
REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _starts(data: bytes, after_letter: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Where units start and where characters start in UTF-8 bytes, and whether the last byte is a letter."""
    raw = np.frombuffer(data, np.uint8)
    letters = ((raw | 32) - 97).astype(np.uint8) < 26
    before = np.empty_like(letters)
    before[:1], before[1:] = after_letter, letters[:-1]
    chars = (raw & 0xC0) != 0x80
    return chars & ~(letters & before), chars, bool(letters[-1])


@lru_cache(maxsize=1)
def _codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class PackedText:
    """A text in frames; ``units``, ``chars``, ``bytes`` and ``places`` count what lies before each frame and in all."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        n = struct.unpack("<I", packed[-4:])[0]
        index = np.frombuffer(packed, np.int64, 5 * n, len(packed) - 4 - 40 * n).reshape(5, n).tolist()
        self.units, self.chars, self.bytes, self.places, self.after_letter = index

    @classmethod
    def pack(cls, pieces: Iterable[bytes]) -> bytes:
        """The packed form of a text that comes in pieces of any length."""
        frames, index, waiting, letter = [], [(0, 0, 0, 0, False)], b"", False

        def add(data: bytes) -> None:
            nonlocal letter
            starts, chars, letter = _starts(data, letter)
            frames.append(_codecs()[0].compress(data))
            units, characters, size, place, _ = index[-1]
            index.append((units + int(starts.sum()), characters + int(chars.sum()), size + len(data), place + len(frames[-1]), letter))

        for piece in pieces:
            waiting = waiting + piece if waiting else piece
            if len(waiting) >= FRAME:
                whole = len(waiting) - len(waiting) % FRAME
                for start in range(0, whole, FRAME):
                    add(waiting[start : start + FRAME])
                waiting = waiting[whole:]
        if waiting:
            add(waiting)
        table = np.array(index, np.int64).T.tobytes() + struct.pack("<I", len(index))
        return b"".join([*frames, struct.pack("<II", SKIPPED, len(table)), table])

    def frame(self, i: int) -> bytes:
        return _codecs()[1].decompress(self.packed[self.places[i] : self.places[i + 1]])

    def cut(self, unit: int) -> tuple[int, int]:
        """How many characters and bytes lie before a unit, counted from 0; only its frame is decompressed."""
        if unit >= self.units[-1]:
            return self.chars[-1], self.bytes[-1]
        i = bisect_right(self.units, unit) - 1
        starts, chars, _ = _starts(self.frame(i), bool(self.after_letter[i]))
        place = int(np.flatnonzero(starts)[unit - self.units[i]])
        return self.chars[i] + int(chars[:place].sum()), self.bytes[i] + place

    def between(self, start: int, end: int) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, frame by frame."""
        i = bisect_right(self.bytes, start) - 1
        while start < end:
            yield self.frame(i)[start - self.bytes[i] : end - self.bytes[i]]
            i += 1
            start = self.bytes[i]

    def find(self, mark: bytes, start: int = 0) -> int:
        """The byte at which ``mark`` first occurs from ``start`` on, or -1."""
        rest, place = b"", start
        for piece in self.between(start, self.bytes[-1]):
            found = (rest + piece).find(mark)
            if found >= 0:
                return place - len(rest) + found
            place += len(piece)
            rest = (rest + piece)[1 - len(mark) :]
        return -1

    def whole(self) -> Iterator[bytes]:
        return self.between(0, self.bytes[-1])


def rearrange(text: PackedText, draws: tuple[int, int, int, int], percent: int, spm_percent: int) -> tuple[str, int | None, int | None, bytes]:
    """The form, the characters of the prefix and the middle, and the packed output for four random numbers."""
    n = text.units[-1]
    if not n or draws[2] % 100 >= percent or any(text.find(mark) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE)):
        return PLAIN, None, None, text.packed
    (c1, b1), (c2, b2) = (text.cut(unit) for unit in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text.between(0, b1), text.between(b1, b2), text.between(b2, text.bytes[-1])
    spm = draws[3] % 100 < spm_percent
    order = ([SUFFIX], suffix, [PREFIX], prefix) if spm else ([PREFIX], prefix, [SUFFIX], suffix)
    output = PackedText.pack(piece for part in (*order, [MIDDLE], middle) for piece in part)
    return SPM if spm else PSM, c1, c2 - c1, output


def restore(output: PackedText, form: str) -> Iterator[bytes]:
    """The text from which an output was made, in pieces."""
    if form == PLAIN:
        yield from output.whole()
        return
    second = output.find(PREFIX if form == SPM else SUFFIX, 3)
    third = output.find(MIDDLE, second + 3)
    first_part, second_part = output.between(3, second), output.between(second + 3, third)
    middle = output.between(third + 3, output.bytes[-1])
    for part in (second_part, middle, first_part) if form == SPM else (first_part, middle, second_part):
        yield from part


def _sha256(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _rows(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[dict[str, list]]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pydict()


def pack_texts(docs: DataFrame) -> DataFrame:
    """Every whole text in seekable frames: ``doc_id, packed``. Store this to cut the same texts again with other draws.

    A null text is packed as an empty one. Repeated rows are packed each; an empty table gives an empty result;
    columns other than the id and the text are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            packed = [PackedText.pack([text] if text else []) for text in part["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(part["doc_id"], pa.int64()), "packed": pa.array(packed, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(pack, PACKED)


def fill_in_middle(packed: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Cut packed texts in three at random units and put the middle last.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: the number of units, ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, two lengths in characters, and the packed output.
    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the suffix first. Texts that are empty
    or hold a marker stay plain, and their lengths are null. Draws depend on the seed and the id only, so repeated
    rows and reruns agree; a null id counts as an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            texts = [PackedText(packed) for packed in part["packed"]]
            seeds = [f"{seed}:{'' if doc_id is None else doc_id}".encode() for doc_id in part["doc_id"]]
            draws = [struct.unpack(">4I", hashlib.sha256(s).digest()[:16]) for s in seeds]
            forms, prefixes, middles, outputs = zip(*(rearrange(t, d, percent, spm_percent) for t, d in zip(texts, draws, strict=True)), strict=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(part["doc_id"], pa.int64()), pa.array([text.units[-1] for text in texts], pa.int64()), pa.array(forms, pa.string()),
                pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return packed.select("doc_id", "packed").mapInArrow(cut, REARRANGED)


def digests(rearranged: DataFrame) -> DataFrame:
    """SHA-256 of every output and of the text rebuilt from it, in place of the output itself."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            outputs = [PackedText(output) for output in part.pop("output")]
            part["output_sha256"] = [_sha256(output.whole()) for output in outputs]
            part["restored_sha256"] = [_sha256(restore(output, form)) for output, form in zip(outputs, part["form"], strict=True)]
            kinds = {"form": pa.string(), "output_sha256": pa.string(), "restored_sha256": pa.string()}
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in part.items()})

    return rearranged.mapInArrow(digest, DIGESTS)
