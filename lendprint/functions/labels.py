"""SQL expressions that normalize device-reported pages, brands, carriers, versions and languages."""

from __future__ import annotations

from collections.abc import Iterable

from lendprint.functions.sql import is_one_of, literal
from lendprint.functions.values import finite
from lendprint.vocabulary import (
    CARRIER_PATTERNS,
    CARRIERS,
    DEFAULT_LANGUAGE,
    HOME_PAGE,
    HOME_TOKENS,
    OTHER,
    UNKNOWN_LANGUAGES,
)


def extract_url_token(url: str) -> str:
    """Extract the text after the second '/', up to the next '/' or '?'. Null if nothing follows that slash."""
    remainder = f"nullif(substr({url}, length(substring_index({url}, '/', 2)) + 2), '')"
    return f"substring_index(substring_index({remainder}, '/', 1), '?', 1)"


def normalize_page(token: str, home_tokens: Iterable[str] = HOME_TOKENS) -> str:
    """Map a URL token to a page name. Nulls and the junk values in ``home_tokens`` map to the home page."""
    return f"coalesce(IF({is_one_of(token, home_tokens)}, NULL, {token}), {literal(HOME_PAGE)})"


def bucket_category(label: str, allowed: Iterable[str], default: str = OTHER) -> str:
    """Keep ``label`` if it exactly matches a value in ``allowed``. Map anything else, including null, to ``default``."""
    map_entries = ", ".join(
        f"{literal(category)}, {literal(category)}" for category in allowed
    )
    return f"coalesce(try_element_at(map({map_entries}), {label}), {literal(default)})"


def clean_label(text: str) -> str:
    """Uppercase the text, replace each run of characters outside A-Z with a single space, and trim."""
    return f"trim(regexp_replace(upper({text}), '[^A-Z]+', ' '))"


def normalize_carrier(cleaned_label: str) -> str:
    """Map a cleaned label to the first carrier whose pattern it contains, falling back to the label itself."""
    when_clauses = " ".join(
        f"WHEN {cleaned_label} RLIKE {literal(pattern)} THEN {literal(carrier)}"
        for carrier, pattern in CARRIER_PATTERNS.items()
    )
    return f"CASE {when_clauses} ELSE {cleaned_label} END"


def carrier_bucket(text: str) -> str:
    """Map a raw carrier name to a carrier with dedicated features, or to the ``OTHER`` bucket."""
    return bucket_category(normalize_carrier(clean_label(text)), CARRIERS)


def parse_version(text: str) -> str:
    """Parse ``major.minor`` as a double: '8.1.0' gives 8.1, '13.10' gives 13.1 and 'Android 12' gives 12."""
    return finite(
        f"try_cast(substring_index(regexp_replace({text}, '[^0-9.]+', ''), '.', 2) AS double)"
    )


def extract_locale_language(locale: str) -> str:
    """Extract a locale's two-character prefix, replacing ``UNKNOWN_LANGUAGES`` with the default language."""
    prefix = f"left({locale}, 2)"
    return f"IF({is_one_of(prefix, UNKNOWN_LANGUAGES)}, {literal(DEFAULT_LANGUAGE)}, {prefix})"
