"""Fingerprints of texts that estimate how much of one text another holds.

A fingerprint keeps every hash of a text's shingles, runs of 12 characters, that
lies below a fixed share of the hash range.  Its length grows with the text, unlike
that of a fixed number of least hashes, so a page can be found in a whole book: the
hashes kept are the same ones in both.  The fingerprint of several texts together is
made of theirs (``merge``), without the texts.

Each end of a text counts as 11 characters more, so short texts have shingles too.  A
text with fewer than 16 hashes below the limit keeps its 16 least ones.  Null and empty texts have
the empty fingerprint, which is wholly held by any other and holds none.  Equal texts
have equal fingerprints.  Long texts are read in pieces, whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from kadry.llm.words import mix

SHINGLE = 12
#: One hash in so many is kept, of 48 bits each.
SCALE = 16
HASH_BYTES = 6
LIMIT = 2 ** (8 * HASH_BYTES) // SCALE
#: Hashes that a short text keeps at least, if it has so many.
FEWEST = 16
#: Characters hashed at once.
PIECE = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_POWER = {n: np.uint64(pow(_BASE, n, 2**64)) for n in (1, 2, 4)}


def _shingle_hashes(points: np.ndarray) -> np.ndarray:
    """Hashes of all runs of 12 code points, from those of runs of 2, 4 and 8."""
    two = points[:-1] * _POWER[1] + points[1:]
    four = two[:-2] * _POWER[2] + two[2:]
    eight = four[:-4] * _POWER[4] + four[4:]
    return mix(eight[:-4] * _POWER[4] + four[8:]) >> np.uint64(64 - 8 * HASH_BYTES)


def _kept(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes below the limit, or the least ones if these are few."""
    below = np.unique(hashes[hashes < LIMIT])
    return below if len(below) >= FEWEST else np.unique(hashes)[:FEWEST]


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes of a text, ascending."""
    if not text:
        return np.zeros(0, np.uint64)
    edge = "\0" * (SHINGLE - 1)
    text, found = edge + text + edge, []
    for start in range(0, len(text) - SHINGLE + 1, PIECE):
        piece = text[start : start + PIECE + SHINGLE - 1].encode("utf-32-le", "surrogatepass")
        found.append(_kept(_shingle_hashes(np.frombuffer(piece, np.uint32).astype(np.uint64))))
    return _kept(np.concatenate(found))


def merge(sketches: Iterable[np.ndarray]) -> np.ndarray:
    """The sketch of several texts together."""
    return _kept(np.concatenate([np.zeros(0, np.uint64), *sketches]))


def _known_up_to(hashes: np.ndarray) -> int:
    """A sketch holds all hashes of its text up to this one."""
    return max(LIMIT - 1, int(hashes[-1])) if len(hashes) >= FEWEST else 2**64 - 1


def share_held(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the shingles behind ``part`` that ``whole`` has too,
    from those hashes that both sketches would hold."""
    if not len(part):
        return 1.0
    known = part[part <= min(_known_up_to(part), _known_up_to(whole))]
    return float(np.isin(known, whole, assume_unique=True).mean()) if len(known) else 0.0


def to_text(hashes: np.ndarray) -> str:
    """Eight characters for each hash."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(packed, ((0, 0), (8 - HASH_BYTES, 0))).view(">u8").ravel().astype(np.uint64)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column."""
    return pa.array([to_text(sketch(t.as_py())) for t in text], pa.string())


@F.arrow_udf(StringType())
def merged(fingerprints: pa.Array) -> pa.Array:
    """The fingerprint of the texts behind a column of fingerprint arrays, nulls left out."""
    return pa.array([to_text(merge(from_text(f) for f in each.as_py() or [] if f)) for each in fingerprints], pa.string())


@F.arrow_udf(DoubleType())
def containment(part: pa.Array, whole: pa.Array) -> pa.Array:
    """Estimated share, from 0 to 1, of one text that another holds, from their
    fingerprints; null if either is null."""
    pairs = ((a.as_py(), b.as_py()) for a, b in zip(part, whole))
    return pa.array([None if a is None or b is None else share_held(from_text(a), from_text(b)) for a, b in pairs], pa.float64())
