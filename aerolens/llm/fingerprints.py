"""Text fingerprints by one-permutation MinHash, as Spark column expressions.

Each five-word shingle is hashed once.  The hash range is cut into bins, and
the smallest hash of each bin is kept.  An empty bin takes the value of
another one, tried in an order that depends on the bin alone, so two texts
borrow from the same bin whenever they can.  Only the low four bits of each
value are stored; the estimate corrects for those that are equal by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Bins that an empty one tries before it compares all filled ones.
TRIES = 4
_BIN_SHIFT = 64 - BIN_BITS
_REST = (1 << _BIN_SHIFT) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Lower-case words between white space; none for a null or blank text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), "")


def shingle_hashes(found: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hash of every run of ``size`` words; fewer words are one shingle."""
    last = F.greatest(F.size(found) - size, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(size))))


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) == F.lit(_REST)


def _bin(value: Column) -> Column:
    return F.shiftright(value, _BIN_SHIFT)


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin in order; an empty bin shows its last value."""
    half = BINS // 2
    ends = F.array(*(F.lit((b << _BIN_SHIFT) | _REST).cast("long") for b in range(-half, half)))
    return let(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))


def _fill(lows: Column) -> Column:
    """Give every empty bin the value of a filled one."""
    filled = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: ~_is_empty(F.get(lows, j)))

    def borrowed(at: Column, others: Column) -> Column:
        tried = [F.get(lows, F.xxhash64(at, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int"))
                 for t in range(TRIES)]
        # The bin number takes the low bits of the hash that orders the filled bins.
        best = F.array_min(F.transform(others, lambda j: F.xxhash64(at, j, F.lit(TRIES))
                                       .bitwiseAND(F.lit(-BINS)).bitwiseOR(j.cast("long"))))
        return F.coalesce(*(F.when(~_is_empty(v), v) for v in tried),
                          F.get(lows, best.bitwiseAND(F.lit(BINS - 1)).cast("int")))

    return let(filled, lambda others: F.transform(
        lows, lambda v, i: F.when(_is_empty(v), borrowed(i, others)).otherwise(v)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text, one hex digit per bin.

    Equal texts have equal fingerprints.  A null, empty or blank text has that
    of a text without words.
    """
    lows = let(words(text), lambda w: _smallest_by_bin(shingle_hashes(w)))
    return let(lows, lambda v: let(_fill(v), lambda full: F.array_join(F.transform(
        full, lambda x: F.hex(x.bitwiseAND(F.lit(15)))), "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                           lambda i: F.substring(a, i + 1, F.lit(1)) == F.substring(b, i + 1, F.lit(1))))
    chance = 1 / 16
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
