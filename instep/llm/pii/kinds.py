"""PII kinds: the detection pattern, canonical form and surrogate template of each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    substr,
    when,
)

from instep.functions.columns import col
from instep.llm.pii.names import (
    ALL_GIVEN_NAMES,
    GENDERED_SUFFIXES,
    NAME_WORD,
    STREET_SUFFIXES,
    STREET_PREFIXES,
)
from instep.llm.pii.templates import (
    PLACEHOLDER,
    masked,
    with_iban_digits,
    with_luhn_digit,
)

_DIGIT = PLACEHOLDER["digit"]
_LEADING_DIGIT = PLACEHOLDER["leading digit"]
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HEX_PAIR = "[0-9A-Fa-f]{2}"
_KEY_LABEL = "(?:[A-Z]{2,9} )?PRIVATE KEY-----"
_STREET_WORD = f" (?:{'|'.join(STREET_SUFFIXES)})"
_SECRET_CHARACTER = r"""[^\s"',;\p{Co}]"""
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:]"""
_TOKEN_PREFIX = "gh[oprsu]_|sk-|sk_live_|xox[abpr]-|Bearer "

# The prefilter only runs at these characters. Digits are listed explicitly, which Java matches faster than a range.
TRIGGER_CHAR_PATTERN = r"[\p{Lu}0123456789@:=_+(-]"


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    A mention is a ``lead`` prefix followed by a ``value``. The prefix and the value's ``ending`` suffix are preserved
    on replacement. ``followed_by`` is a lookahead and is not part of the mention.

    Values with the same ``canonical`` form are the same entity. Its surrogate is generated from the ``template`` of
    that form and post-processed by ``completed``. A ``grouped`` value has separators, which are ignored when
    identifying the entity and preserved in each mention.

    ``clue`` is the prefilter pattern: it must start with a character in :data:`TRIGGER_CHAR_PATTERN` and match
    somewhere in every mention. A kind that always starts with a trigger digit or symbol can omit it, in which case
    its full pattern is used.
    """

    name: str
    value: str
    lead: str = ""
    ending: str = ""
    followed_by: str = ""
    clue: str = ""
    grouped: bool = False
    canonical: Callable[[Column], Column] = _identity
    template: Callable[[Column], Column] = masked
    completed: Callable[[Column], Column] = _identity

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.value})" if self.lead else self.value

    @property
    def pattern_in_text(self) -> str:
        return (
            f"(?:{self.pattern})(?={self.followed_by})"
            if self.followed_by
            else self.pattern
        )


def _email_template(address: Column) -> Column:
    """Build an email template under a reserved example domain, so the surrogate is never a real address."""
    return concat(
        masked(regexp_extract(address, "^[^@]*@[^.]*", 0)), lit(".example.net")
    )


def _number_template(digits: Column) -> Column:
    """Build a number template that preserves a leading zero and never introduces one."""
    first_digit = when(digits.startswith("0"), "0").otherwise(_LEADING_DIGIT)
    return concat(first_digit, masked(substr(digits, lit(2))))


def _card_template(digits: Column) -> Column:
    """Build a card template that preserves the first digit, which identifies the card network."""
    return concat(left(digits, lit(1)), masked(substr(digits, lit(3))))


def _iban_template(account: Column) -> Column:
    return concat(left(account, lit(2)), masked(substr(account, lit(5))))


def _ipv4_template(address: Column) -> Column:
    """Build an IPv4 template in which each octet keeps its digit count and stays below 256."""
    partly_masked = regexp_replace(address, r"\b\d\d\b", _LEADING_DIGIT + _DIGIT)
    return regexp_replace(masked(partly_masked), _DIGIT * 3, "1" + _DIGIT * 2)


def _hex_template(value: Column) -> Column:
    return regexp_replace(value, "[0-9a-f]", PLACEHOLDER["hex"])


def _encoded_template(value: Column) -> Column:
    """Mask a Base64 value without preserving character classes, since even case would leak part of the key."""
    return regexp_replace(value, r"[\w+/-]", PLACEHOLDER["letter or digit"])


def _street_template(address: Column) -> Column:
    """Mask the house number and capitalised words, preserving words like "rue de la"."""
    consonant, vowel, final = (
        PLACEHOLDER[f"Latin {part}"] for part in ("consonant", "vowel", "final")
    )
    street = regexp_replace(
        address, NAME_WORD, PLACEHOLDER["upper"] + vowel + consonant + vowel + final
    )
    return regexp_replace(regexp_replace(street, r"^\d", _LEADING_DIGIT), r"\d", _DIGIT)


def _secret_template(secret: Column) -> Column:
    return when(
        secret.rlike("^[0-9]*+[a-f][0-9a-f]*+$"), _hex_template(secret)
    ).otherwise(masked(secret))


def _name_template(stem: Column) -> Column:
    """Build a pronounceable name template with the same script and roughly the same length as the stem."""
    num_syllables = greatest((length(stem) / 2).cast("int"), lit(2))

    def build_template(script: str) -> Column:
        consonant, vowel, final = (
            PLACEHOLDER[f"{script} {part}"] for part in ("consonant", "vowel", "final")
        )
        middle = repeat(lit(vowel + consonant), num_syllables - 1)
        return concat(lit(consonant), middle, lit(vowel + final))

    non_latin = (
        when(stem.rlike(rf"^\p{{Is{script}}}"), build_template(script))
        for script in ("Cyrillic", "Greek")
    )
    return coalesce(*non_latin, build_template("Latin"))


# Order matters: if two kinds match at the same position, the earlier one takes precedence.
REGEX_KINDS = (
    PiiKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}",
        clue=r"@[\p{L}\p{N}-]{1,63}+\.",
        canonical=lower,
        template=_email_template,
    ),
    PiiKind(
        "private_key",
        rf"[A-Za-z0-9+/]{{16}}[A-Za-z0-9+/=\s]*+-----END {_KEY_LABEL}",
        lead=rf"-----BEGIN {_KEY_LABEL}\s*+",
        ending=f"-----END {_KEY_LABEL}",
        template=_encoded_template,
    ),
    PiiKind(
        "web_token",
        r"[\w-]{8,2048}+\.[\w-]{8,}+\.[\w-]{8,}+",
        lead="(?:Bearer )?eyJ",
        clue=r"J(?<=eyJ)[\w-]{8}",
        template=_encoded_template,
    ),
    PiiKind(
        "url_password",
        r"(?=[^\s/@]{0,127}?[\p{L}\p{N}])[\w!$%&*+.=^~-]{1,128}+",
        lead=r"[a-z][a-z0-9+]{1,23}+://[\w%.-]{0,64}+:",
        followed_by="@",
        clue=r"://[\w%.-]{0,64}+:",
        template=_secret_template,
    ),
    PiiKind("access_key", "[A-Z0-9]{16}", lead="AKIA|ASIA", clue="A[KS]IA[A-Z0-9]{16}"),
    PiiKind(
        "api_token",
        r"(?=[\w-]{0,255}\d)[\w-]{20,}+",
        lead=_TOKEN_PREFIX,
        clue=rf"(?:[_-]|Bearer )(?<={_TOKEN_PREFIX})[\w-]{{20}}",
    ),
    PiiKind(
        "secret",
        # After a colon, a plain word is more likely prose than a secret.
        rf"""(?:(?<=[="']|= )|(?={_SECRET_CHARACTER}{{0,255}}\d))(?={_SECRET_CHARACTER}{{0,255}}[\p{{L}}\p{{N}}])"""
        rf"{_SECRET_CHARACTER}{{6,}}(?<![.)])",
        lead=rf"""{_SECRET_LABEL} ?["']?""",
        clue=f"[=:](?<={_SECRET_LABEL})",
        template=_secret_template,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){1,5}(?: ?\d{1,3})?",
        clue=r"\d(?<=[A-Z]{2}\d)\d ?[A-Z0-9]{4} ?\d{4}",
        grouped=True,
        template=_iban_template,
        completed=with_iban_digits,
    ),
    PiiKind(
        "card",
        r"(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        grouped=True,
        template=_card_template,
        completed=with_luhn_digit,
    ),
    PiiKind(
        "national_id", r"\d{3}-\d\d-\d{4}", grouped=True, template=_number_template
    ),
    PiiKind(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        template=_ipv4_template,
    ),
    PiiKind(
        "ipv6",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}|[23Ff][0-9A-Fa-f]{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
        clue=f"(?::{_HEXTET}){{7}}|::{_HEXTET}",
        canonical=lower,
        template=_hex_template,
    ),
    PiiKind(
        "mac_address",
        f"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})",
        clue=f"(?:[:-]{_HEX_PAIR}){{5}}",
        grouped=True,
        canonical=lower,
        template=_hex_template,
    ),
    PiiKind(
        "street_address",
        rf"[1-9]\d{{0,4}}+(?:(?: {NAME_WORD}){{1,3}}?{_STREET_WORD}"
        rf"|,? (?:{'|'.join(STREET_PREFIXES)})(?: d[eu]s?)?(?: la)?(?: {NAME_WORD}){{1,2}})",
        ending=_STREET_WORD,
        template=_street_template,
    ),
    PiiKind(
        "phone",
        # North American numbers, national numbers with a leading zero, and any number after a country code.
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}"
        r"|(?<=\+\d{1,3}[ .-]?)\(?\d(?:\)?[ .-]?\d){6,13}",
        lead=r"\+\d{1,3}[ .-]|\+\d|",
        grouped=True,
        template=_number_template,
    ),
)

# Names are only matched in documents where they were detected as part of a person's name, including in upper case.
GIVEN_NAME = PiiKind(
    "given_name", f"(?iu:{'|'.join(ALL_GIVEN_NAMES)})", canonical=initcap
)
FAMILY_NAME = PiiKind(
    "family_name",
    rf"{NAME_WORD}|\p{{Lu}}[\p{{Lu}}\p{{M}}'’-]++",
    ending=rf"(?<=\p{{L}}\p{{L}})(?iu:{'|'.join(GENDERED_SUFFIXES)})",
    canonical=initcap,
    template=_name_template,
    completed=initcap,
)

# Fallback for mentions that only match in context, such as a phone number whose country code is attached to a word.
OTHER = PiiKind("other", "(?s).+")

PII_KINDS = (*REGEX_KINDS, GIVEN_NAME, FAMILY_NAME, OTHER)


def dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    """Select the expression for the PII kind named in each row's ``kind`` column."""
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in PII_KINDS)
    )
