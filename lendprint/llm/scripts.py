"""Unicode script helpers: detect scripts without spaces between words and group characters by script and category."""

import re
import unicodedata
from collections import defaultdict
from functools import cache

# Ranges for a regex character class: Thai, Lao, Tibetan and Myanmar, Khmer, ideographic marks, kana, and Han.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

# First and last characters of common alphabets, which are grouped separately from the rest of their script.
_COMMON_ALPHABETS = ("09", "AZ", "az", "ÀÖ", "ØÞ", "àö", "øþ", "АЯ", "ая")
# Unicode has no letters or digits at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x40000

is_unspaced = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]").fullmatch


@cache
def alphabets() -> list[str]:
    """Return all letters, marks and digits, grouped by script and category. Digits, A-Z and a-z come first.

    A script's uppercase letters are in the same order as its lowercase letters. Characters added after Unicode 3.2
    are grouped separately, so the other groups stay stable across Python versions.
    """
    groups = defaultdict(list)
    for char in map(chr, range(_LETTER_CODE_POINT_LIMIT)):
        if (category := unicodedata.category(char))[0] in "LM" or category == "Nd":
            groups[_classify_char(char, category)].append(char)
    return ["".join(sorted(chars, key=str.lower)) for chars in groups.values()]


def _classify_char(char: str, category: str) -> tuple:
    for first, last in _COMMON_ALPHABETS if char <= "я" else ():
        if first <= char <= last:
            return (first,)
    has_case_pair = char.swapcase().swapcase() == char != char.swapcase()
    case_forms = char.lower() + char.upper() if has_case_pair else char
    # A letter's Unicode name starts with its script and type, e.g. HANGUL SYLLABLE.
    script = unicodedata.name(case_forms[0], "").split()[
        : 2 if category[0] == "L" else 1
    ]
    in_unicode_3_2 = all(
        unicodedata.ucd_3_2_0.category(form) != "Cn" for form in case_forms
    )
    return (
        *script,
        category,
        has_case_pair,
        in_unicode_3_2,
        len(case_forms.encode()),
        bool(is_unspaced(char)),
    )
