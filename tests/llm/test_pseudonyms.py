"""Tests for format-preserving pseudonymization. All cards, numbers, dates and addresses are synthetic."""

import hashlib
import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address

import pytest

from lendprint.llm import queries
from lendprint.llm.pseudonyms import pseudonymize, depseudonymize
from lendprint.sources.tables import read_table
from tests.llm.support import DOC_SCHEMA, documents, physical_plan, uses_python_udf
from tests.support import collect_by_key, make_df, collect_rows

KEY = "a key for tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "6011000990139424009": "card",
    "6011 0009 9013 9424 009": "card",
    "6205 5000 0000 0000 004": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (136) 555-7479": "phone",
    "136-555-7479": "phone",
    "136 555 7479": "phone",
    "(136) 555 7479": "phone",
    "+11365557479": "phone",
    "+44 20 7946 0958": "phone",
    "+45 32123456": "phone",
    "+49 (30) 901820": "phone",
    "192.0.2.44": "ipv4",
    "203.000.113.007": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "jo.doe+9@mail.example.org": "email",
    "JO.DOE+9@mail.example.org": "email",
    "josé_müller@example.de": "email",
    "nguyễn@example.vn": "email",
    "алёна@example.ru": "email",
    "γιώργος@example.gr": "email",
    "张伟88@例子.公司": "email",
    "अर्जुन@example.in": "email",
}
NON_PII_TEXTS = [
    "4111111111111112 GB83WEST12345698765432 February 30, 2020 or May 2020",
    "666-45-6789 000-45-6789 123-00-6789",
    "256.1.1.1 1.2.3.4.5 version 4.0.",
    "2023-02-29 1899-12-31 13/13/2020 0000-00-00",
    "0.4111111111111111 ab4111111111111111 4111111111111111ef",
    "2001 2002 2003 2004 2005 2006 2007 2008 2009 2010 2011 2012 2013 2014 2015 2016",
    "2001:db8:: 2024:03:25 10:30:00 face::add 2001:1:2:3::4:5:6:7 2001:db8::12345",
    "a@b @example.org 12345 +12 (555)",
]


def luhn_holds(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def layout(text):
    return [
        category if (category := unicodedata.category(char))[0] in "LMN" else char
        for char in text
    ]


def pseudonymize_texts(spark, texts, key=KEY, **options):
    rows = collect_by_key(
        pseudonymize(documents(spark, texts), key, **options), "doc_id"
    )
    return [rows[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = pseudonymize_texts(spark, [f"See ({value})." for value in PII_SAMPLES])
    assert [[entity["kind"] for entity in row["pii"]] for row in rows] == [
        [kind] for kind in PII_SAMPLES.values()
    ]
    assert all(row["text"] == f"See ({row['pii'][0]['pseudonym']})." for row in rows)
    return {value: row["pii"][0]["pseudonym"] for value, row in zip(PII_SAMPLES, rows)}


def test_pseudonym_is_different_valid_value_in_same_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and layout(pseudonym) == layout(value)
        if PII_SAMPLES[value] == "card":
            assert luhn_holds(pseudonym) and pseudonym[0] == value[0]
        if PII_SAMPLES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in pseudonym[4:].replace(" ", "") + pseudonym[:4]
                    )
                )
                % 97
                == 1
            )
        if PII_SAMPLES[value] == "ipv4":
            assert max(map(int, pseudonym.split("."))) <= 255
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ") and pseudonyms[
        "+45 32123456"
    ].startswith("+45 ")


def test_equal_values_share_pseudonym_across_formats(pseudonyms):
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert (
        len({digits[value] for value in PII_SAMPLES if value.startswith("4111")}) == 1
    )
    assert (
        len({digits[value][-10:] for value in PII_SAMPLES if value.endswith("7479")})
        == 1
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
        "29/02/2024": "%d/%m/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert (
        pseudonyms["JO.DOE+9@mail.example.org"].lower()
        == pseudonyms["jo.doe+9@mail.example.org"]
    )


def reference_feistel(digits, radices, kind):
    for round_number in range(1, 11):
        active_mask = [
            (position + round_number) % 2 == 0 for position in range(len(digits))
        ]
        round_input = [
            -radix if active else digit
            for digit, radix, active in zip(digits, radices, active_mask)
        ]
        seed = ",".join(
            map(
                str,
                [
                    hashlib.sha256(KEY.encode()).hexdigest(),
                    kind,
                    round_number,
                    *round_input,
                ],
            )
        )
        shifts = (
            int(hashlib.sha256(f"{seed}:{position}".encode()).hexdigest()[:14], 16)
            for position in range(len(digits))
        )
        digits = [
            (digit + shift * active) % radix
            for digit, shift, active, radix in zip(digits, shifts, active_mask, radices)
        ]
    return digits


def reference_cycle_walk(value, permute, invariant):
    candidate = permute(value)
    while invariant(candidate) != invariant(value):
        candidate = permute(candidate)
    return candidate


def test_pseudonyms_match_reference_feistel_network(pseudonyms):
    def encrypt_digits(text, kind):
        return "".join(
            map(str, reference_feistel(list(map(int, text)), [10] * len(text), kind))
        )

    def encrypt_card(card):
        return next(
            filter(
                luhn_holds,
                (
                    f"{card[0]}{encrypt_digits(card[1:-1], 'card')}{check_digit}"
                    for check_digit in range(10)
                ),
            )
        )

    def luhn_extension_mask(card):
        return [luhn_holds(f"{card}{digit}") for digit in range(10)]

    def encrypt_date(day):
        low, high = reference_feistel(
            divmod((day - date(1900, 1, 1)).days, 17)[::-1], [17, 4297], "date"
        )
        return date(1900, 1, 1) + timedelta(low + 17 * high)

    assert pseudonyms["+11365557479"] == "+1" + encrypt_digits("1365557479", "phone")
    octets = zip(
        [100, 0, 0, 10], reference_feistel([92, 0, 2, 34], [156, 10, 10, 90], "ipv4")
    )
    assert pseudonyms["192.0.2.44"] == ".".join(
        str(lower_bound + digit) for lower_bound, digit in octets
    )
    assert pseudonyms["2024-02-29"] == str(
        reference_cycle_walk(date(2024, 2, 29), encrypt_date, lambda day: day.day > 12)
    )
    assert pseudonyms["4111111111111111"] == reference_cycle_walk(
        "4111111111111111", encrypt_card, luhn_extension_mask
    )


def assert_restores_originals(spark, pseudonymized, originals):
    assert [
        row["text"]
        for row in collect_rows(
            depseudonymize(documents(spark, pseudonymized), KEY).orderBy("doc_id")
        )
    ] == originals


def test_card_pseudonym_is_independent_of_grouping_and_short_trailing_numbers(spark):
    rng, texts = random.Random(1), []
    for length in [*range(13, 20)] * 6:
        payload = rng.choice("3456") + "".join(rng.choices("0123456789", k=length - 2))
        card = next(
            filter(luhn_holds, (f"{payload}{check_digit}" for check_digit in range(10)))
        )
        boundaries = [0, *sorted(rng.sample(range(5, length), 3)), length]
        groupings = [re.findall(f".{{1,{size}}}", card) for size in (19, 4, 2, 5)]
        groupings.append(
            [card[start:end] for start, end in zip(boundaries, boundaries[1:])]
        )
        texts.append(", ".join(rng.choice(" -").join(groups) for groups in groupings))
    suffixed_cards = [
        f"4111 1111 1111 1111 {code}" for code in [*range(120, 130), *range(10)]
    ]
    pseudonymized = [
        row["text"] for row in pseudonymize_texts(spark, texts + suffixed_cards)
    ]
    for text, output in zip(texts, pseudonymized):
        (digits,) = set(re.sub("[ -]", "", output).split(","))
        assert (
            luhn_holds(digits) and digits not in text and layout(output) == layout(text)
        )
    assert not any("1111 1111" in text for text in pseudonymized)
    assert_restores_originals(spark, pseudonymized, texts + suffixed_cards)


def test_digit_sequences_and_email_local_parts_have_no_length_limit(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    emails = [f"{'a' * length}@example.org" for length in (257, 20_000)]
    digit_sequences = [
        f"{'2024 ' * n_groups}{card} 2024" for n_groups in (*range(58, 68), 20_000)
    ]
    pseudonymized = [
        row["text"] for row in pseudonymize_texts(spark, [*emails, *digit_sequences])
    ]
    assert pseudonymized[2:] == [
        sequence.replace(card, pseudonyms[card]) for sequence in digit_sequences
    ]
    assert all(
        len(set(text)) > 26 and "aaaaaa" not in text for text in pseudonymized[:2]
    )
    assert_restores_originals(spark, pseudonymized, [*emails, *digit_sequences])


def test_local_part_letters_change_within_script_and_surrounding_text_is_preserved(
    spark, pseudonyms
):
    letters = "ễơёßώς张めク한กשبकि𐐨𠀀"
    texts = [f"{letters}{n}@example.org" for n in range(6)] + [
        "ΝΊΚΟΣ@example.gr",
        "νίκοσ@example.gr",
    ]
    texts.append("请联系jo.doe+9@mail.example.org或josé_müller@example.de。")
    *pseudonymized, upper, lower, sentence = (
        row["text"] for row in pseudonymize_texts(spark, texts)
    )
    for letter, *replacements in zip(letters, *pseudonymized):
        char_classes = {
            (unicodedata.name(char).split()[0], unicodedata.category(char))
            for char in [letter, *replacements]
        }
        assert len(set(replacements)) > 1 and len(char_classes) == 1
    assert "".join(map(str.lower, upper)) == lower
    assert (
        sentence
        == f"请联系{pseudonyms['jo.doe+9@mail.example.org']}或{pseudonyms['josé_müller@example.de']}。"
    )
    assert_restores_originals(spark, [*pseudonymized, upper, lower, sentence], texts)


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    (row,) = pseudonymize_texts(spark, [", ".join(PII_SAMPLES)], "another key")
    assert not {entity["pseudonym"] for entity in row["pii"]} & set(pseudonyms.values())


def test_pseudonymization_is_permutation_of_small_domain(spark):
    emails = [
        f"{letter}{digit}@example.org"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for digit in range(10)
    ]
    (row,) = pseudonymize_texts(spark, [" ".join(emails)])
    assert sorted(row["text"].split()) == emails
    assert sum(map(str.__eq__, row["text"].split(), emails)) < 8


def test_depseudonymize_restores_original_texts(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days=n))
        for n in (*range(0, 73049, 487), 73048)
    ]
    ssns = [f"{area:03}-99-0001" for area in (1, 665, 667, 899)]
    texts = [
        " ".join(dates),
        " ".join(ssns),
        "; ".join([*PII_SAMPLES, *NON_PII_TEXTS]),
        "at 2020-01-05T10:30:00Z",
        None,
        "",
    ]
    pseudonymized_df = (
        pseudonymize(documents(spark, texts), KEY)
        .selectExpr("*", "size(pii) AS n_pii")
        .drop("pii")
    )
    rows = collect_by_key(depseudonymize(pseudonymized_df, KEY), "doc_id")
    assert [rows[doc_id]["text"] for doc_id in range(len(texts))] == texts
    assert [rows[doc_id]["n_pii"] for doc_id in range(len(texts))] == [
        len(dates),
        4,
        len(PII_SAMPLES),
        1,
        0,
        0,
    ]


def test_invalid_values_and_null_or_empty_texts_are_unchanged(spark):
    texts = [*NON_PII_TEXTS, None, "", "no digit at all"]
    assert [(row["text"], row["pii"]) for row in pseudonymize_texts(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_detects_adjacent_values_at_end_of_very_long_text(spark, pseudonyms):
    adjacent_values = [
        "+1 (136) 555-7479",
        "192.0.2.44",
        "4111111111111111",
        "4111111111111111",
        "josé_müller@example.de",
    ]
    filler = "a" * 200_000 + " " + "7" * 200_000 + " x.y" * 50_000
    (row,) = pseudonymize_texts(spark, [" ".join([filler, *adjacent_values])])
    assert row["text"] == " ".join([filler, *map(pseudonyms.get, adjacent_values)])


def test_detects_card_adjacent_to_other_numbers(spark, pseudonyms):
    values = ["4111 1111 1111 1111", "4111-1111-1111-1111", "2024-02-29"]
    templates = [
        "in 2024 {0}.",
        "pin 7300 {0} 0925",
        "1999 2000 {0} {1} 1234",
        "May 5, {0}",
        "{0} {2}",
        "9/9/{1}",
    ]
    templates += ["2024 {0}です", "2024-{1}"]
    texts = [template.format(*values) for template in templates]
    pseudonymized = [row["text"] for row in pseudonymize_texts(spark, texts)]
    assert pseudonymized == [
        template.format(*map(pseudonyms.get, values)) for template in templates
    ]
    assert [
        row["text"]
        for row in collect_rows(
            depseudonymize(documents(spark, pseudonymized), KEY).orderBy("doc_id")
        )
    ] == texts


def test_card_takes_precedence_over_overlapping_luhn_match(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    groups = [
        f"{n:04}"
        for n in (*range(1230, 1260), *range(9000, 9030))
        if luhn_holds(f"{n} {card[:14]}")
    ]
    pseudonymized = [
        row["text"]
        for row in pseudonymize_texts(spark, [f"{group} {card}" for group in groups])
    ]
    assert len(groups) == 6 and pseudonymized == [
        f"{group} {pseudonyms[card]}" for group in groups
    ]
    assert [
        len(row["pii"])
        for row in pseudonymize_texts(spark, [f"2024 {groups[0]} {card[:14]} 0001"])
    ] == [1]


def test_equivalent_ipv6_notations_share_pseudonym(spark):
    notations = [
        "2001:db8::8a2e:370:7334",
        "2001:0db8:0000:0000:0000:8a2e:0370:7334",
        "2001:DB8:0:0:0:8A2E:370:7334",
    ]
    texts = [
        f"from [{address}]:443"
        for address in [*notations, "2001:db8::8a2e:370:7335", "2001:db8:5::"]
    ]
    rows = pseudonymize_texts(spark, texts)
    assert [[entity["kind"] for entity in row["pii"]] for row in rows] == [
        ["ipv6"]
    ] * len(texts)
    addresses = [IPv6Address(row["pii"][0]["pseudonym"]) for row in rows]
    assert (
        len(set(addresses[:3])) == 1
        and len({*addresses, IPv6Address(notations[0])}) == 4
    )
    pseudonymized = [row["text"] for row in rows]
    assert list(map(len, pseudonymized)) == list(map(len, texts))
    assert [
        row["text"]
        for row in collect_rows(
            depseudonymize(documents(spark, pseudonymized), KEY).orderBy("doc_id")
        )
    ] == texts


def test_supports_month_name_and_day_first_date_formats(spark, pseudonyms):
    (row,) = pseudonymize_texts(
        spark, ["29/02/2024; February 29, 2024; 29 February 2024"], day_first=True
    )
    expected = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (
        row["text"]
        == f"{expected:%d/%m/%Y}; {expected:%B} {expected.day}, {expected.year}; {expected.day} {expected:%B %Y}"
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, pseudonyms):
    schema = {
        **DOC_SCHEMA,
        **dict.fromkeys(["value", "layout", "candidate", "_found", "pii"], "int"),
    }
    rows = collect_rows(
        pseudonymize(
            make_df(spark, [(None, "192.0.2.44", 1, 2, 3, 4, 5)] * 2, schema), KEY
        )
    )
    pseudonym = pseudonyms["192.0.2.44"]
    assert (
        rows
        == [
            dict(
                zip(
                    schema,
                    (
                        None,
                        pseudonym,
                        1,
                        2,
                        3,
                        4,
                        [{"kind": "ipv4", "pseudonym": pseudonym}],
                    ),
                )
            )
        ]
        * 2
    )
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), "")


def test_query_changes_exactly_the_documents_with_pii(spark, small_dir, caplog):
    result = queries.pseudonymized_documents(spark, small_dir)
    assert "public trial key" in caplog.text
    assert not uses_python_udf(result) and "Exchange" not in physical_plan(result)
    rows = collect_by_key(result, "doc_id")
    for doc in collect_rows(read_table(spark, small_dir, "documents")):
        values = re.findall(
            r"[a-z.0-9]+@[a-z.0-9]+|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+",
            doc["text"],
        )
        values += filter(luhn_holds, re.findall(r"\b\d{16}\b", doc["text"]))
        row = rows[doc["doc_id"]]
        assert row["n_pii"] == len(values) and (row["text"] == doc["text"]) == (
            not values
        )
        assert not any(value in row["text"] for value in values)
