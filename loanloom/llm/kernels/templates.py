"""Template tokenization, which replaces numbers, names and units with typed slots."""

import functools
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from loanloom.llm.kernels import arrays

# Token types. A slot value stores its type in its two lowest bits.
PLAIN, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Words treated as units when they follow a number: length, mass, volume, time, money and others.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees mph kph watt watts kw kwh volt volts joule joules calorie calories
    byte bytes kb mb gb tb
"""

# Common English sentence and question openers, which are not treated as names when capitalised.
OPENING_WORDS = """
    a after all an and are as at because before but by calculate can compute could determine did do
    does during each every explain find for from given he her his how i if in is it its let my no
    now of on or our she since so solve some suppose that the their then there these they this
    those to was we were what when where which while who why will with would yes you your
"""

_OPENING = 4
_GAP, _LETTER, _DIGIT, _IDEOGRAPH = range(4)

# Kana and Han are written without spaces, so each character is a separate token.
_IDEOGRAPH_RANGES = ((0x3041, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


class TokenizedTexts(NamedTuple):
    """Token hashes (``symbols``) and slot values (``slots``, 0 for plain tokens) for each text."""

    symbols: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


@functools.cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's character class and whether it is uppercase."""
    categories = arrays.unicode_categories()
    classes = np.isin(categories.astype("S1"), [b"L", b"M"]) * np.uint8(_LETTER)
    classes[categories == b"Nd"] = _DIGIT
    for first, last in _IDEOGRAPH_RANGES:
        classes[first : last + 1] = _IDEOGRAPH
    return classes, np.isin(categories, [b"Lu", b"Lt"])


def _tokenize(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and case-insensitive hashes of the word and number tokens."""
    classes = _build_character_tables()[0].take(code_points)
    between_digits = 1 + np.flatnonzero(
        (classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)
    )
    classes[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = _DIGIT
    class_changed = np.diff(classes, prepend=np.uint8(_GAP)) != 0
    boundaries = np.flatnonzero(class_changed | (classes == _IDEOGRAPH))
    token_runs = np.flatnonzero(classes[boundaries] != _GAP)
    starts = boundaries[token_runs]
    ends = np.append(boundaries, len(code_points))[token_runs + 1]
    lower = arrays.unicode_lower_case().take(code_points)
    folded = (lower ^ (lower >> 16) * 0x9E37).astype("<u2")
    return starts, ends, arrays.hash_spans(folded.view(np.uint8), 2 * starts, 2 * ends)


@functools.cache
def _build_word_role_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return the listed words' hashes and roles. A trailing role is the default for other words."""
    roles = {}
    for role, words in (
        (NUMBER, NUMBER_WORDS),
        (UNIT, UNIT_WORDS),
        (_OPENING, OPENING_WORDS),
    ):
        roles |= dict.fromkeys(
            _tokenize(arrays.to_code_points([words]).values)[2], role
        )
    return pd.Index(np.array(list(roles))), np.array([*roles.values(), PLAIN], np.uint8)


def read(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the verbatim and template tokenizations. Both ignore case and punctuation.

    A name is a capitalised word that is neither all uppercase nor a common sentence opener.
    Sentence position is ignored, so a passage tokenizes the same way wherever it appears.
    Consecutive names are merged into one slot, as are consecutive number words.
    """
    code_points, text_offsets = arrays.to_code_points(
        [f"{text}\n\n" for text in arrays.decode_texts(texts)]
    )
    starts, ends, hashes = _tokenize(code_points)
    offsets = np.searchsorted(starts, text_offsets)
    (classes, is_upper), (word_index, word_roles) = (
        _build_character_tables(),
        _build_word_role_lookup(),
    )
    roles = word_roles[word_index.get_indexer(hashes)]
    first_chars = code_points[starts]
    is_adjacent = starts - np.roll(ends, 1) <= 1
    is_adjacent[:1] = False

    token_types = np.zeros(len(hashes), np.uint8)
    token_types[
        is_upper[first_chars] & ~is_upper[code_points[starts + 1]] & (roles != _OPENING)
    ] = NAME
    token_types[(classes[first_chars] == _DIGIT) | (roles == NUMBER)] = NUMBER
    token_types[(roles == UNIT) & is_adjacent & (np.roll(token_types, 1) == NUMBER)] = (
        UNIT
    )
    is_continuation = (
        is_adjacent
        & (token_types == np.roll(token_types, 1))
        & ((token_types == NAME) | (roles == NUMBER))
    )

    group_starts = np.flatnonzero(~is_continuation)
    values = np.add.reduceat(hashes, group_starts)
    token_types = token_types[group_starts]
    placeholders = arrays.mix64(np.arange(4, dtype=np.uint64))
    template = TokenizedTexts(
        symbols=np.where(token_types == PLAIN, values, placeholders[token_types]),
        slots=np.where(token_types == PLAIN, 0, (values << 2) | token_types),
        offsets=np.searchsorted(group_starts, offsets),
    )
    return TokenizedTexts(hashes, np.zeros_like(hashes), offsets), template
