"""Format-preserving pseudonymization of PII in text, in pure Spark SQL and without a shuffle.

Each validated value is parsed into a sequence of symbols, permuted by a keyed Feistel network and rendered in its
original format. The result is a valid value of the same kind. For a given key, equal values get the same pseudonym in
every document, regardless of punctuation, and distinct values never collide.
"""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendprint.functions.sql import literal, matches, quoted
from lendprint.llm.scripts import UNSPACED_SCRIPT_RANGES, alphabets
from lendprint.llm.tasks import unique_column_name

FEISTEL_ROUNDS = 10
# Cycle walking permutes a value until its trait matches the original, in two nested loops of this many iterations each.
# The rarest trait needs 100 steps on average. SQL cannot break out of a loop, but it can skip a whole inner loop.
MAX_CYCLE_WALK_STEPS = 64
# For longer values, the round function hashes the unchanged half once instead of once per symbol.
MAX_SHORT_SYMBOLS = 256

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Dates are permuted within a two-century range whose day count is the product of the two radices.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class _PiiFormat:
    """One format of a ``kind`` of PII. The fields after ``pattern`` are SQL expressions over the matched ``value``.

    ``symbols`` returns an array of ``(digit, radix)``, and ``render`` formats the array ``permuted`` of the same shape.
    ``trait`` is a string invariant, computed from ``permuted``, that a pseudonym must preserve to be parsed the same
    way as the original value.
    """

    kind: str
    pattern: str
    symbols: str
    render: str
    is_valid: str = "true"
    trait: str = "string(NULL)"


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    output_col: str = "pii",
    day_first: bool = False,
) -> DataFrame:
    """Replace the PII in each full text, and add an array with the ``kind`` and ``pseudonym`` of each value.

    - ``card``: 13 to 19 digits, in any grouping, that pass the Luhn check. The first digit is preserved. In a longer
      sequence of numbers, of any length, a card must start at a group of four or more digits that is not a year, and
      have no inner group under three digits. Among overlapping valid candidates, one that starts with 2 to 6 is
      preferred, then the leftmost, then the longest.
    - ``iban``: a European account number that passes the mod-97 check. The country code is preserved and the check
      digits are recomputed.
    - ``ssn``: a US social security number with a valid area, group and serial.
    - ``phone``: North American, or international with a plus sign. The country code is preserved.
    - ``ipv4``: four octets up to 255. Each keeps its number of digits.
    - ``ipv6``: a global address. Its first group and zeros are preserved, and each group keeps its number of digits.
    - ``date``: a calendar date from 1900 to 2099, as 2024-03-25, 25.03.2024, 03/25/2024, 25/03/2024, March 25, 2024 or
      25 March 2024. ``day_first`` resolves ambiguous dates. A day after the 12th maps to a day after the 12th.
    - ``email``: letters and digits in the local part, of any length and script, are permuted within their alphabets.
      The domain is preserved. In scripts without spaces, anything before a Latin letter is treated as surrounding text.

    Values that fail validation are left unchanged. A null or empty text is also unchanged and gets an empty array. All
    rows are kept, and an existing output column is overwritten. The query plan contains a digest of the key that is
    enough to reverse the pseudonyms: protect plans and event logs as you would the key.
    """
    return _replace_pii(docs, key, text_col, output_col, day_first, forwards=True)


def depseudonymize(
    docs: DataFrame, key: str, text_col: str = "text", day_first: bool = False
) -> DataFrame:
    """Reverse ``pseudonymize``.

    Texts are restored exactly, except for leading zeros in days and months and the case of IPv6 addresses. A card
    directly after other digit groups is misparsed if those groups plus part of its pseudonym pass the Luhn check.
    """
    temp_col = unique_column_name(docs, "_revealed")
    return _replace_pii(docs, key, text_col, temp_col, day_first, forwards=False).drop(
        temp_col
    )


def _replace_pii(
    docs: DataFrame,
    key: str,
    text_col: str,
    output_col: str,
    day_first: bool,
    forwards: bool,
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key")
    email_format = _email_format()
    numeric_formats = _numeric_formats(day_first)
    # A number must not be part of a word or a dotted sequence, though a date may be followed by a time.
    number_pattern = rf"(?:{'|'.join(fmt.pattern for fmt in numeric_formats)})(?:(?=T[0-9]{{2}}:)|(?![0-9A-Za-z]|\.[0-9]))"
    # A sequence of digit groups, which may contain cards, ends where another value, an expiry date or a time begins.
    group_pattern = r"[0-9]++(?![A-Za-z]|\.[0-9])"
    stop_pattern = f"{number_pattern}|{email_format.pattern}|[0-9]{{1,2}}[/:][0-9]"
    sequence_pattern = f"(?=(?:[0-9][ -]?){{{_CARD_DIGIT_COUNTS[0]}}}){group_pattern}(?:[ -](?!{stop_pattern}){group_pattern})*+"
    pattern = literal(
        rf"{email_format.pattern}|(?=[0-9+(A-Z])(?<![0-9A-Za-z]|[0-9]\.)(?:{number_pattern}|{sequence_pattern})"
    )
    text = f"string({quoted(text_col)})"
    key_digest = hashlib.sha256(key.encode()).hexdigest()

    formats = [email_format, *numeric_formats, _card_format()]
    replacement = _replacement_expr(
        formats,
        lambda symbols, tweak: _feistel_permute(symbols, key_digest, tweak, forwards),
    )
    candidates = (
        f"regexp_extract_all(IF({text} RLIKE '[0-9@]', {text}, ''), {pattern}, 0)"
    )
    matches_col = unique_column_name(docs, "_found")
    rewritten = _interleave(
        f"split({text}, {pattern})",
        f"transform({matches_col}, parts -> concat_ws('', parts.pseudonym))",
    )
    columns = {
        text_col: expr(f"IF(size({matches_col}) = 0, {text}, {rewritten})"),
        output_col: expr(
            f"filter(flatten({matches_col}), part -> part.kind IS NOT NULL)"
        ),
    }
    parts = f"IF({matches('candidate', '[0-9 -]++')}, {_split_card_numbers('candidate')}, array(candidate))"
    replaced_parts = f"transform({parts}, value -> {replacement})"
    replaced_df = docs.withColumn(
        matches_col, expr(f"transform({candidates}, candidate -> {replaced_parts})")
    )
    return replaced_df.withColumns(columns).drop(matches_col)


def _replacement_expr(
    formats: Sequence[_PiiFormat], permute: Callable[[str, str], str]
) -> str:
    """Build SQL mapping ``value`` to ``(kind, pseudonym)``, or to ``(null, value)`` if no format accepts it."""

    def build_format_case(expressions: Sequence[str]) -> str:
        return f"CASE layout {' '.join(f'WHEN {i} THEN {sql}' for i, sql in enumerate(expressions))} END"

    conditions = (
        f"IF({matches('value', fmt.pattern)}, {fmt.is_valid}, false)" for fmt in formats
    )
    format_index = f"CASE {' '.join(f'WHEN {condition} THEN {i}' for i, condition in enumerate(conditions))} END"
    kind = build_format_case([literal(fmt.kind) for fmt in formats])
    symbols = build_format_case([fmt.symbols for fmt in formats])
    trait = build_format_case([fmt.trait for fmt in formats])
    permuted = _cycle_walk(symbols, permute("walk.symbols", kind), trait)
    pseudonym = _let(
        "permuted", permuted, build_format_case([fmt.render for fmt in formats])
    )
    replacement = _let(
        "layout",
        format_index,
        f"struct({kind} AS kind, coalesce({pseudonym}, value) AS pseudonym)",
    )
    return _let("letter_ranges", _alphabet_ranges(), replacement)


def _cycle_walk(symbols: str, next_symbols: str, trait: str) -> str:
    """Permute until the trait matches the input's, giving a permutation within each trait (Black and Rogaway)."""
    step = _let(
        "permuted",
        next_symbols,
        f"struct(permuted AS symbols, {trait} <=> wanted AS has_arrived)",
    )
    iterations = f"sequence(1, IF(wanted IS NULL, 1, {MAX_CYCLE_WALK_STEPS}))"
    initial_state = "struct(given AS symbols, false AS has_arrived)"
    inner_loop = f"aggregate({iterations}, so_far, (walk, step) -> IF(walk.has_arrived, walk, {step}))"
    outer_loop = f"aggregate({iterations}, {initial_state}, (so_far, lap) -> IF(so_far.has_arrived, so_far, {inner_loop})).symbols"
    return _let(
        "given", symbols, _let("wanted", _let("permuted", "given", trait), outer_loop)
    )


def _feistel_permute(symbols: str, key_digest: str, tweak: str, forwards: bool) -> str:
    """Build SQL for a keyed permutation of an array of symbols.

    The two halves are the even and odd positions. Each round adds a keyed hash of one half to each symbol of the other,
    modulo the symbol's radix, so subtracting the same hashes in reverse order inverts the permutation.
    """
    rounds, sign = (
        (f"sequence(1, {FEISTEL_ROUNDS})", "+")
        if forwards
        else (f"sequence({FEISTEL_ROUNDS}, 1)", "-")
    )
    unchanged_half = "transform(state, (symbol, place) -> string(IF((place + turn) % 2 = 0, -symbol.radix, symbol.digit)))"
    hash_input = (
        f"concat_ws(',', '{key_digest}', {tweak}, string(turn), {unchanged_half})"
    )
    seed = _let(
        "listed",
        hash_input,
        f"IF(size(state) > {MAX_SHORT_SYMBOLS}, sha2(listed, 256), listed)",
    )
    shift = (
        "bigint(conv(left(sha2(concat(seed, ':', string(place)), 256), 14), 16, 10))"
    )
    shifted = _symbol(
        f"pmod(symbol.digit {sign} {shift}, symbol.radix)", "symbol.radix"
    )
    round_expr = _let(
        "seed",
        seed,
        f"transform(state, (symbol, place) -> IF((place + turn) % 2 = 0, {shifted}, symbol))",
    )
    return f"aggregate({rounds}, {symbols}, (state, turn) -> {round_expr})"


def _email_format() -> _PiiFormat:
    local_part = "substring_index(value, '@', 1)"
    # Include unassigned code points to match letters newer than the JVM's Unicode version.
    letters = r"\p{L}\p{M}\p{Nd}\p{Cn}"
    local_char = f"[{letters}._%+-]"
    unspaced_char = f"[{UNSPACED_SCRIPT_RANGES}]"
    # The first lookahead is only an optimization to skip ordinary words.
    start = rf"(?![^ @]{{0,64}}+ )(?:(?<!{local_char})|\G|(?<={unspaced_char})(?=[A-Za-z]))(?={local_char})"
    spaced_chars = f"[{local_char}&&[^{UNSPACED_SCRIPT_RANGES}]]*+"
    domain = rf"(?:[{letters}-]{{1,63}}+\.){{1,127}}(?:[A-Za-z]{{2,24}}|[\p{{L}}\p{{M}}&&[^A-Za-z]]{{2,24}})"
    return _PiiFormat(
        "email",
        f"{start}{spaced_chars}(?:{unspaced_char}++(?![A-Za-z]){spaced_chars})*+@{domain}",
        _character_symbols(local_part),
        f"concat({_permuted_characters(local_part)}, '@', substring_index(value, '@', -1))",
    )


def _numeric_formats(day_first: bool) -> list[_PiiFormat]:
    slash_formats = [
        _numeric_date_format(order, "/")
        for order in (("dmy", "mdy") if day_first else ("mdy", "dmy"))
    ]
    date_formats = [
        _numeric_date_format("ymd", "-"),
        _numeric_date_format("dmy", "."),
        *slash_formats,
        _written_date_format(),
    ]
    return [
        _ipv4_format(),
        _ipv6_format(),
        _iban_format(),
        _ssn_format(),
        *date_formats,
        _phone_format(),
    ]


_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_NUMERIC_FIELDS_EXPR = "transform(split(value, '[^0-9]'), field -> int(field))"
_PERMUTED_DIGITS_EXPR = "array_join(CAST(permuted.digit AS array<string>), '')"

_CARD_DIGIT_COUNTS = range(13, 20)
_CARD_LENGTH_LOOKAHEAD = rf"(?=[0-9](?:[ -]?[0-9]){{{_CARD_DIGIT_COUNTS[0] - 1},{_CARD_DIGIT_COUNTS[-1] - 1}}}\z)"
_STANDARD_CARD_PATTERN = f"{_CARD_LENGTH_LOOKAHEAD}(?:[0-9]+|(?!{_YEAR})[0-9]{{4,}}(?:[ -][0-9]{{3,}})*[ -][0-9]+)"
_MAX_STANDARD_CARD_GROUPS = 6
# Leading digits of the major payment networks.
_CARD_NETWORK_PREFIX = "[2-6]"
# A short first group must start with a network prefix, and must not be a separate number preceding a standard card.
_IRREGULAR_CARD_PATTERN = (
    f"(?!.*(?:[0-9]{{15}}|(?:[ -][0-9]{{4}}){{4}})){_CARD_NETWORK_PREFIX}.*"
)
_ANY_CARD_PATTERN = f"{_CARD_LENGTH_LOOKAHEAD}(?:[0-9]+|(?!{_YEAR})[0-9]{{4}}.*|{_IRREGULAR_CARD_PATTERN})"


def _card_format() -> _PiiFormat:
    """Build the card format. Its trait preserves the Luhn result of every longer candidate that contains the card."""
    payload_sum = _luhn_sum("body || '0'")
    digits = _let(
        "body",
        f"left(value, 1) || {_PERMUTED_DIGITS_EXPR}",
        f"body || string(pmod(-{payload_sum}, 10))",
    )
    return _PiiFormat(
        "card",
        _ANY_CARD_PATTERN,
        _decimal_symbols(f"substr({_DIGITS_EXPR}, 2, length({_DIGITS_EXPR}) - 2)"),
        _replace_digits(digits),
        f"{_luhn_sum(_DIGITS_EXPR)} % 10 = 0",
        _let("body", digits, f"concat({payload_sum} % 10, body RLIKE '^{_YEAR}')"),
    )


def _split_card_numbers(digit_groups: str) -> str:
    """Build SQL that splits a sequence of digit groups into an array of cards and surrounding text, in linear time.

    Each group that starts a card is marked with a letter encoding the card's digit count: lowercase if it has a payment
    network prefix, uppercase otherwise. A single regex pass then extracts the cards from left to right, never letting
    an uppercase match span a lowercase marker.
    """

    def card_length_expr(text: str, pattern: str) -> str:
        return _let(
            "value",
            text,
            f"IF({matches('value', pattern)} AND {_card_format().is_valid}, length({_DIGITS_EXPR}), NULL)",
        )

    candidate_length = card_length_expr(
        "btrim(array_join(slice(parts, head + 1, n), ''), ' -')", _STANDARD_CARD_PATTERN
    )
    max_length = f"array_max(transform(sequence(1, {_MAX_STANDARD_CARD_GROUPS}), n -> {candidate_length}))"
    marker = f"nvl(chr(ascii(IF(part RLIKE '^{_CARD_NETWORK_PREFIX}', 'a', 'A')) + {max_length}), '')"
    marked_groups = _let(
        "parts",
        f"split({digit_groups}, '(?<=[ -])')",
        f"transform(parts, (part, head) -> {marker} || part)",
    )
    card_pattern = "|".join(
        f"{chr(ord(letter) + n)}(?:[^0-9{excluded_chars}]*+[0-9]){{{n}}}"
        for letter, excluded_chars in (("a", ""), ("A", "a-z"))
        for n in _CARD_DIGIT_COUNTS
    )
    extracted_parts = f"regexp_extract_all(array_join({marked_groups}, ''), '{card_pattern}|[A-Z]?[^A-Za-z]++', 0)"
    unmarked_parts = (
        f"transform({extracted_parts}, part -> regexp_replace(part, '[A-Za-z]', ''))"
    )
    return f"IF({card_length_expr(digit_groups, _ANY_CARD_PATTERN)} IS NULL, {unmarked_parts}, array({digit_groups}))"


def _luhn_sum(digits: str) -> str:
    weighted = "IF(place % 2 = 0, int(d), int(d) * 2 % 10 + int(d) div 5)"
    return f"aggregate(transform(split(reverse({digits}), ''), (d, place) -> {weighted}), 0L, (total, d) -> total + d)"


def _iban_format() -> _PiiFormat:
    def mod97_expr(text: str) -> str:
        step = "(rest * IF(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97"
        return f"aggregate(split({text}, ''), 0, (rest, c) -> {step})"

    patterns = (
        f"(?:{countries})(?!0[01]|99)[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    account = "replace(substr(value, 5), ' ', '')"
    payload_remainder = mod97_expr("body || left(value, 2) || '00'")
    new_iban = _let(
        "body",
        _permuted_characters(account),
        f"printf('%s%02d%s', left(value, 2), 98 - {payload_remainder}, body)",
    )
    return _PiiFormat(
        "iban",
        f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join(patterns)})",
        _character_symbols(account),
        _interleave("split(value, '[^ ]')", f"split({new_iban}, '')"),
        f"{mod97_expr(f'{account} || left(value, 4)')} = 1",
    )


def _ssn_format() -> _PiiFormat:
    area, group, serial = (f"{_NUMERIC_FIELDS_EXPR}[{i}]" for i in range(3))
    symbols = map(
        _symbol,
        (f"{area} - IF({area} > 666, 2, 1)", f"{group} - 1", f"{serial} - 1"),
        (898, 99, 9999),
    )
    new_area = "permuted[0].digit + IF(permuted[0].digit >= 665, 2, 1)"
    return _PiiFormat(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        f"array({', '.join(symbols)})",
        f"format_string('%03d-%02d-%04d', {new_area}, permuted[1].digit + 1, permuted[2].digit + 1)",
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
    )


def _phone_format() -> _PiiFormat:
    country_code_length = "CASE WHEN value RLIKE '^[+][17]' THEN 1 WHEN startswith(value, '+') THEN 2 ELSE 0 END"
    prefix_length = f"greatest(length({_DIGITS_EXPR}) - 10, {country_code_length})"
    return _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:(?:[ .-]| ?\(|\) ?)?[0-9]){7,14}",
        _decimal_symbols(f"substr({_DIGITS_EXPR}, {prefix_length} + 1)"),
        _replace_digits(
            f"concat(left({_DIGITS_EXPR}, {prefix_length}), {_PERMUTED_DIGITS_EXPR})"
        ),
    )


def _ipv4_format() -> _PiiFormat:
    lower_bound = "CASE WHEN octet < 10 THEN 0 WHEN octet < 100 THEN 10 ELSE 100 END"
    radix = "CASE WHEN octet < 10 THEN 10 WHEN octet < 100 THEN 90 ELSE 156 END"
    octets = f"zip_with({_NUMERIC_FIELDS_EXPR}, permuted, (octet, symbol) -> string({lower_bound} + symbol.digit))"
    return _PiiFormat(
        "ipv4",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        f"transform({_NUMERIC_FIELDS_EXPR}, octet -> {_symbol(f'octet - {lower_bound}', radix)})",
        f"array_join(zip_with(split(value, '[.]'), {octets}, (old, new) -> lpad(new, length(old), '0')), '.')",
        f"array_max({_NUMERIC_FIELDS_EXPR}) <= 255",
    )


def _ipv6_format() -> _PiiFormat:
    group = "[0-9A-Fa-f]{1,4}"
    significant_digits = "'[1-9A-Fa-f][0-9A-Fa-f]*'"
    groups = f"regexp_extract_all(substr(value, 5), {significant_digits}, 0)"
    lower_bound = "shiftleft(1, 4 * length(digits) - 4)"
    new_groups = f"zip_with({groups}, permuted, (digits, symbol) -> hex({lower_bound} + symbol.digit))"
    address = "left(value, 4) || " + _interleave(
        f"split(substr(value, 5), {significant_digits})", new_groups
    )
    return _PiiFormat(
        "ipv6",
        f"[23][0-9A-Fa-f]{{3}}(?:(?::{group}){{7}}|(?::{group}){{0,6}}:(?:(?::{group}){{1,6}}|:))",
        f"transform({groups}, digits -> {_symbol(f'int(conv(digits, 16, 10)) - {lower_bound}', f'15 * {lower_bound}')})",
        _let("address", address, "IF(value = lower(value), lower(address), address)"),
        f"size({groups}) > 1 AND regexp_count(value, '{group}|::') <= 8",
    )


def _numeric_date_format(order: str, separator: str) -> _PiiFormat:
    """Build a numeric date format with its fields in ``order``, a permutation of 'ymd'."""
    format_spec = "IF(length(value) = 10, '%02d', '%d')"
    field_exprs = {
        "y": "string(year(new))",
        "m": f"printf({format_spec}, month(new))",
        "d": f"printf({format_spec}, day(new))",
    }
    return _date_format(
        f"[{separator}]".join(
            _YEAR if field == "y" else "[0-9]{1,2}" for field in order
        ),
        [f"{_NUMERIC_FIELDS_EXPR}[{order.index(field)}]" for field in "ymd"],
        f"concat_ws('{separator}', {', '.join(field_exprs[field] for field in order)})",
    )


def _written_date_format() -> _PiiFormat:
    months = f"split('{_MONTHS}', '[|]')"
    month = f"array_position({months}, regexp_substr(value, '[A-Za-z]+'))"
    day = "int(regexp_substr(value, '[0-9]+'))"
    template = "IF(contains(value, ','), '%1$s %2$d, %3$d', '%2$d %1$s %3$d')"
    return _date_format(
        f"(?:(?:{_MONTHS}) [0-9]{{1,2}},|[0-9]{{1,2}} (?:{_MONTHS})) {_YEAR}",
        ["int(right(value, 4))", month, day],
        f"printf({template}, element_at({months}, month(new)), day(new), year(new))",
    )


def _date_format(
    pattern: str, year_month_day: Sequence[str], render_expr: str
) -> _PiiFormat:
    parsed_date = f"try_cast(printf('%04d-%d-%d', {', '.join(year_month_day)}) AS date)"
    day_offset, (low_radix, high_radix) = (
        f"datediff({parsed_date}, DATE'{_FIRST_DAY}')",
        _DAY_RADICES,
    )
    new_date = f"date_add(DATE'{_FIRST_DAY}', permuted[0].digit + {low_radix} * permuted[1].digit)"
    return _PiiFormat(
        "date",
        pattern,
        f"array({_symbol(f'{day_offset} % {low_radix}', low_radix)}, {_symbol(f'{day_offset} div {low_radix}', high_radix)})",
        _let("new", new_date, render_expr),
        f"{parsed_date} >= DATE'{_FIRST_DAY}' AND {parsed_date} <= DATE'{_LAST_DAY}'",
        f"string(day({new_date}) > 12)",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _symbol(digit: str, radix: str | int) -> str:
    return f"struct(int({digit}) AS digit, {radix} AS radix)"


def _decimal_symbols(digits: str) -> str:
    return f"transform(split({digits}, ''), d -> {_symbol('d', 10)})"


@cache
def _alphabet_ranges() -> str:
    """Build SQL for the concatenated ``alphabets`` as ranges of consecutive code points.

    Each range is an array of its first and last code point, its offset, and the offset and size of its alphabet.
    """
    ranges, alphabet_offset = [], 0
    for alphabet in alphabets():
        for _, range_entries in groupby(
            enumerate(map(ord, alphabet), alphabet_offset),
            lambda entry: entry[1] - entry[0],
        ):
            offsets, code_points = zip(*range_entries)
            ranges.append(
                [
                    code_points[0],
                    code_points[-1],
                    offsets[0],
                    alphabet_offset,
                    len(alphabet),
                ]
            )
        alphabet_offset += len(alphabet)
    return (
        f"from_json('{json.dumps(ranges, separators=(',', ':'))}', 'array<array<int>>')"
    )


def _find_range(condition: str) -> str:
    """Build SQL to find the range ``r`` matching ``condition``. An ASCII character ``c`` only needs the first three."""
    return f"get(filter(IF(ascii(c) < 128, slice(letter_ranges, 1, 3), letter_ranges), r -> {condition}), 0)"


_CHAR_RANGE_EXPR = _find_range("ascii(c) <= r[1] AND ascii(c) >= r[0]")


def _character_symbols(text: str) -> str:
    symbol = _let(
        "own",
        _CHAR_RANGE_EXPR,
        _symbol("nvl(ascii(c) - own[0] + own[2] - own[3], 0)", "nvl(own[4], 1)"),
    )
    return f"transform(split({text}, ''), c -> {symbol})"


def _permuted_characters(text: str) -> str:
    code_point = _let(
        "new",
        _find_range("target >= r[2] AND target <= r[2] + r[1] - r[0]"),
        "new[0] + target - new[2]",
    )
    character = _let(
        "target",
        f"{_CHAR_RANGE_EXPR}[3] + symbol.digit",
        f"decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32')",
    )
    return f"array_join(zip_with(split({text}, ''), permuted, (c, symbol) -> nvl({character}, c)), '')"


def _replace_digits(digits: str) -> str:
    """Build SQL that replaces the digits of ``value`` in order, preserving its punctuation."""
    return _interleave("split(value, '[0-9]')", f"split({digits}, '')")


def _interleave(segments: str, replacements: str) -> str:
    return f"array_join(zip_with({segments}, {replacements}, (gap, filling) -> concat(gap, coalesce(filling, ''))), '')"
