"""Fingerprints of texts by winnowing, with DataFrame functions only.

Every run of ``GRAM_WORDS`` words gets a hash, rolled up from the hashes of its parts. Of every
``WINDOW`` runs in a row the one with the smallest hash is chosen, the rightmost on a tie. Any
passage of ``GRAM_WORDS + WINDOW - 1`` words that two texts share thus leaves them a common
hash, wherever it stands.

A chosen run is one 64-bit code with its hash and place, so that the smallest code is the one
to choose. ``code_hashes`` and ``code_places`` take codes apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8
#: In longer runs without white space, every character is a word.
LONGEST_WORD = 24
# Characters of scripts that don't part words, each a word of its own: Thai, Lao, Burmese, Khmer,
# Chinese and Japanese.
_UNPARTED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_OTHER = rf"[^\x20\x09-\x0D{_UNPARTED}]"
WORD = rf"(?<!{_OTHER}){_OTHER}{{1,{LONGEST_WORD}}}+(?!{_OTHER})|{_OTHER}|[{_UNPARTED}]"
_LAST_PLACE = (1 << 31) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _joined(values: Column, ahead: int, join: Callable[[Column, Column], Column]) -> Column:
    """Join every element with the one ``ahead`` places further on (null beyond the end)."""
    return F.zip_with(values, F.slice(values, ahead + 1, F.greatest(F.size(values), F.lit(1))), join)


def _both(one: Column, other: Column) -> Column:
    return F.xxhash64(one, other)


def _smaller(one: Column, other: Column) -> Column:
    return F.least(one, other)


def _grams(words: Column) -> Column:
    """Hashes of all runs of five words; one of all words if there are fewer."""
    def of(single: Column) -> Column:
        pairs = _joined(single, 1, _both)
        fours = _with(pairs, lambda twos: _joined(twos, 2, _both))
        fives = F.zip_with(fours, F.slice(single, GRAM_WORDS, F.greatest(F.size(single), F.lit(1))),
                           _both)
        return F.slice(fives, 1, F.greatest(F.size(single) - (GRAM_WORDS - 1), F.lit(1)))

    return _with(F.transform(words, lambda word: F.xxhash64(word)), of)


def _nearby(reach: int) -> Callable[[Column], Column]:
    """From the smallest codes of windows of ``reach`` places, those of twice as many."""
    return lambda smallest: _joined(smallest, reach, _smaller)


def winnow(text: Column) -> Column:
    """Codes of the chosen runs of a text, in text order.

    A text with fewer than ``GRAM_WORDS`` words has one code. Null and texts without words have
    none.
    """
    words = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    codes = F.transform(_grams(words), lambda gram, place: F.shiftleft(
        gram.bitwiseAND(F.lit(0x7FFFFFFF)), 32) + (F.lit(_LAST_PLACE) - place))

    def chosen(all_codes: Column) -> Column:
        smallest, reach = all_codes, 1
        while reach < WINDOW:
            smallest = _with(smallest, _nearby(reach))
            reach *= 2
        return F.array_distinct(
            F.slice(smallest, 1, F.greatest(F.size(all_codes) - (WINDOW - 1), F.lit(1))))

    return _with(codes, chosen)


def code_hashes(codes: Column) -> Column:
    """Distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(codes, lambda code: F.shiftright(code, 32)))


def code_places(codes: Column) -> Column:
    """Number of the word at which each chosen run begins, from 0."""
    return F.transform(codes, lambda code: (
        F.lit(_LAST_PLACE) - code.bitwiseAND(F.lit(_LAST_PLACE))).cast("int"))


def written(codes: Column) -> Column:
    """A fingerprint as text: hexadecimal codes, joined by commas."""
    return F.concat_ws(",", F.transform(codes, lambda code: F.hex(code)))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, 1 if neither has any."""
    def compared(hashes: Column) -> Column:
        shared = F.size(F.array_intersect(hashes[0], hashes[1]))
        total = F.size(hashes[0]) + F.size(hashes[1]) - shared
        return F.when(total == 0, 1.0).otherwise(shared / total)

    return _with(F.array(code_hashes(one), code_hashes(other)), compared)
