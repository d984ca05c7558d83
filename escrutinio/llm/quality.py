"""Quality rules: word statistics and compression bands.

Text that repeats itself compresses far better than prose, and random
characters compress far worse.  Both show in the zstandard ratio (original
bytes over compressed bytes) of the whole document and of its fixed-size
chunks.  Short texts compress less, so the accepted band depends on length.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_rows

WHITE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"

# (bytes from which the band holds, least ratio, greatest ratio)
BANDS = (
    (0, 0.5, 2.5),
    (200, 1.1, 2.5),
    (500, 1.2, 2.7),
    (1000, 1.4, 2.9),
    (2000, 1.5, 3.1),
    (4000, 1.6, 3.3),
    (16000, 1.7, 3.6),
)
CHUNK_BYTES = 4096
# A document fails when more than this share of its bytes lies in chunks outside their band.
MAX_BAD_CHUNKS = 0.5

COLUMNS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "ratio": "double",
    "bad_chunks": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers = dict(zip(dict.fromkeys(words), count()))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 20:  # keep the next product within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    hit = np.zeros(len(words), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        hit[starts + shift] = True
    return int(hit.sum())


def repeated_lines(data: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def compression(data: bytes, compressor: zstandard.ZstdCompressor, bands=BANDS) -> tuple[float, float, bool]:
    """Whole-document ratio, share of the bytes in chunks outside their band, and the verdict."""
    starts = [band[0] for band in bands]

    def measure(part: bytes) -> tuple[float, bool]:
        ratio = len(part) / len(compressor.compress(part)) if part else 0.0
        _, least, most = bands[bisect_right(starts, len(part)) - 1]
        return ratio, least <= ratio <= most

    ratio, good = measure(data)
    chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    # A single chunk is the whole document, which is measured already.
    bad = sum(len(chunk) for chunk in chunks if not measure(chunk)[1]) / len(data) if len(chunks) > 1 else 0.0
    return ratio, bad, good and bad <= MAX_BAD_CHUNKS


def quality_rules(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bands=BANDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: its statistics, the base rule and the verdict.

    Words are runs of anything but ASCII white space.  A null text counts as
    one without words; it and an empty text fail the base rule.  Other columns
    of ``documents`` are ignored, but those named in ``carry`` follow as
    ``carried_0``, ``carried_1`` and so on.  Nothing is shuffled.
    """

    def start():
        compressor = zstandard.ZstdCompressor(level=3)

        def rate(doc_id, data, *carried):
            data = data or b""
            words = data.split()
            n = len(words)
            # UTF-8 continuation bytes don't start a code point.
            solid = np.frombuffer(data.translate(None, WHITE), np.uint8)
            chars = int(np.count_nonzero((solid & 0xC0) != 0x80))
            symbols = len(data) - len(data.translate(None, SYMBOLS))
            repeats = repeated_words(words)
            ratio, bad, good = compression(data, compressor, bands)
            failed = n < 50 or 100 * repeats > 50 * n
            counts = n, chars, symbols, repeated_lines(data), repeats
            return doc_id, *counts, ratio, bad, failed, good and not failed, *carried

        return rate

    rows = documents.select(F.col(id_column), F.col(text_column).cast("binary"), *map(F.col, carry))
    kinds = dict(documents.dtypes)
    return map_rows(rows, {id_column: "bigint", **COLUMNS, **{f"carried_{at}": kinds[name] for at, name in enumerate(carry)}}, start)
