"""Build surrogate templates, fill their placeholders with pseudorandom characters, and compute check digits."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from instep.functions.columns import lookup
from instep.llm.text import let

# The alphabet for each placeholder. Final consonants are chosen so generated names never end in a gendered suffix.
ALPHABETS = {
    "digit": string.digits,
    "leading digit": "2345678",
    "hex": "0123456789abcdef",
    "letter or digit": string.ascii_letters + string.digits,
    "upper": string.ascii_uppercase,
    "Latin": string.ascii_lowercase,
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "Han": "安白春东风光海华江金兰林明宁平青山天文新阳永玉云",
    "Latin consonant": "bdfghklmnprstvw",
    "Latin vowel": "aeiou",
    "Latin final": "dlmnrt",
    "Cyrillic consonant": "бвгдзклмнпрст",
    "Cyrillic vowel": "аеиоу",
    "Cyrillic final": "дклмрт",
    "Greek consonant": "βγδζκλμνπρστ",
    "Greek vowel": "αειο",
    "Greek final": "δκλμρτ",
}

# Placeholders are Unicode private-use characters, which must not appear in entities of any kind.
PLACEHOLDER = {name: chr(0xE000 + index) for index, name in enumerate(ALPHABETS)}

_CHARACTER_CLASSES = {
    r"\p{N}": "digit",
    r"\p{IsCyrillic}": "Cyrillic",
    r"\p{IsGreek}": "Greek",
    r"\p{IsHan}": "Han",
    r"\p{Lu}": "upper",
    r"\p{L}": "Latin",
}


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def masked(value: Column) -> Column:
    """Replace letters and digits with placeholders of the same class and script, preserving punctuation."""
    for pattern, alphabet in _CHARACTER_CLASSES.items():
        value = regexp_replace(value, pattern, PLACEHOLDER[alphabet])
    return value


def fill_template(template: Column, seed: Column) -> Column:
    """Replace each placeholder with a character from its alphabet, chosen by hashing the seed and position."""
    alphabets = {PLACEHOLDER[name]: alphabet for name, alphabet in ALPHABETS.items()}

    def fill_placeholder(character: Column, index: Column) -> Column:
        def sample_character(alphabet: Column) -> Column:
            return substr(
                alphabet,
                (pmod(xxhash64(seed, index), length(alphabet)) + 1).cast("int"),
                lit(1),
            )

        return coalesce(let(lookup(character, alphabets), sample_character), character)

    return array_join(transform(split_characters(template), fill_placeholder), "")


def with_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a payment card number."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split_characters(reverse(digits)), apply_weight),
        lit(0),
        lambda acc, n: acc + n,
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def with_iban_digits(account: Column) -> Column:
    """Insert the two IBAN check digits between the country code and the account number."""
    country = left(account, lit(2))
    number = substr(account, lit(3))
    values = transform(
        split_characters(concat(number, country, lit("00"))),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), number)
