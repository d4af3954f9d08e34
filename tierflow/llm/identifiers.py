"""PII identifier types, with their detection patterns and surrogate expressions.

The SQL expressions reference `mention` (the matched text), `value` (its normalized form) and `digest` (keyed
pseudorandom bytes). A mention ends with the characters of its value, possibly with separators between them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from tierflow.functions.sql import case_when, literal
from tierflow.llm.person_names import SCRIPTS

# Caseless letters are not word characters, because their scripts may not put spaces around an address.
WORD_CHARACTER = r"[\p{LC}\p{Nd}]"

# Substitution groups: each character is replaced with one from the same group.
_DIGITS = "0123456789"
_HEX_GROUPS = (_DIGITS, "abcdef", "ABCDEF")
_ACCENTED_VOWELS = "àáâäèéêëìíîïòóôöùúûü"
_LETTER_GROUPS = (
    _ACCENTED_VOWELS,
    *(group for script in SCRIPTS for group in (script.consonants, script.vowels)),
)
_TEXT_GROUPS = (_DIGITS, *_LETTER_GROUPS, *(group.upper() for group in _LETTER_GROUPS))

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_DOMAIN_LABEL = r"[\p{LC}\d-]{1,63}"
_SECRET_NAME = r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}"""
_KEY_PREFIX = (
    r"(?:AIza|AKIA|gh[opsu]_|github_pat_|glpat-|sk[_-](?:live_|test_)?|xox[abp]-)"
)
_WEB_TOKEN = r"eyJ[\w-]{8,8192}+\.[\w-]{8,}+\.[\w-]{8,}+"
_SECRET_PREFIX = rf"""\A(?:{_SECRET_NAME}["']?|Bearer )?(?:{_KEY_PREFIX}|eyJ)?(?=.)"""

# Street types in English, German, French and Spanish, by position relative to the street name and house number.
_STREET_AFTER_NAME = r" (?:Avenue|Boulevard|Lane|Road|Street)\b"
_STREET_NAME_SUFFIX = r"(?:allee|gasse|straße|strasse|[ -]Straße) "
_STREET_AFTER_NUMBER = (
    r" (?:avenue|boulevard|chemin|impasse|rue) (?:(?:de la|des|de|du) )?"
)
_STREET_BEFORE_NAME = r"(?:Avenida|Calle|Paseo|Plaza) (?:(?:de la|del|de) )?"
_STREET_WORDS = (
    _STREET_AFTER_NAME,
    _STREET_NAME_SUFFIX,
    _STREET_AFTER_NUMBER,
    _STREET_BEFORE_NAME,
)
_STREET_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:[ -]\p{Lu}\p{Ll}{1,30}+){0,2}"
_HOUSE_NUMBER = r"\d{1,5}+[A-Za-z]?"


class Identifier(NamedTuple):
    """A PII identifier type. If `separated` is set, mentions of the same value may use different separators."""

    kind: str
    pattern: str
    value: str
    surrogate: str
    is_valid: str = "true"
    separated: bool = False


def draw_from_digest(salt: object, upper_bound: object) -> str:
    """Build SQL for an integer in [0, `upper_bound`) derived from the digest and the SQL expression `salt`."""
    return f"int(pmod(xxhash64(digest, {salt}), {upper_bound}))"


def scramble_text(text: str, groups: Sequence[str] = _TEXT_GROUPS) -> str:
    """Build SQL that substitutes each letter and digit within its group, preserving script, case and punctuation."""
    fallback = f"if(lower(c) = upper(c), c, {literal(SCRIPTS[0].consonants)})"
    group_chars = case_when(
        {f"contains({literal(group)}, c)": literal(group) for group in groups}, fallback
    )
    replacement = f"substr(members, 1 + {draw_from_digest('i', 'length(members)')}, 1)"
    return f"array_join(transform(transform({split_characters(text)}, c -> {group_chars}), (members, i) -> {replacement}), '')"


def split_characters(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).', 0)"


def _luhn_sum(digits: str) -> str:
    weighted_digit = (
        "(c, i) -> if(i % 2 = 0, int(c), 2 * int(c) - if(int(c) > 4, 9, 0))"
    )
    return f"aggregate(transform({split_characters(f'reverse({digits})')}, {weighted_digit}), 0, (total, n) -> total + n)"


def _modulo_97(text: str) -> str:
    """Build SQL for the mod-97 checksum used to validate IBANs. Each letter expands to two digits."""
    return f"aggregate({split_characters(text)}, 0, (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"


def _card_number_surrogate() -> str:
    """Build SQL for a surrogate card number with the same network and length and a valid check digit."""
    payload = f"concat(left(value, 2), {scramble_text('substr(value, 3, length(value) - 3)', [_DIGITS])})"
    checksum = _luhn_sum(f"concat({payload}, '0')")
    return f"concat({payload}, string(pmod(-{checksum}, 10)))"


def _iban_surrogate() -> str:
    """Build SQL for a surrogate IBAN with the same country and length and valid check digits."""
    account = scramble_text("substr(value, 5)")
    checksum = _modulo_97(f"concat({account}, left(value, 2), '00')")
    return f"concat(left(value, 2), lpad(string(98 - {checksum}), 2, '0'), {account})"


def _ipv4_surrogate() -> str:
    """Build SQL for a surrogate IPv4 address with the same number of digits in each octet."""
    octet = f"array({draw_from_digest('i', 10)}, 10 + {draw_from_digest('i', 90)}, 100 + {draw_from_digest('i', 155)})[length(part) - 1]"
    return (
        f"array_join(transform(split(value, '[.]'), (part, i) -> string({octet})), '.')"
    )


def _street_address_surrogate() -> str:
    """Build SQL that replaces the street name and house number, preserving the street type."""
    pattern = literal(f"(.*?)({'|'.join(_STREET_WORDS)})(.*)")
    prefix, street_type, suffix = (
        f"regexp_extract(value, {pattern}, {group})" for group in (1, 2, 3)
    )
    return f"regexp_replace(concat({scramble_text(prefix)}, {street_type}, {scramble_text(suffix)}), '(?<![0-9])0', '1')"


_MENTION_DIGITS = "regexp_replace(mention, '[^0-9]', '')"
_TOP_LEVEL_DOMAIN = "substring_index(value, '.', -1)"

# Ordered by precedence: if several patterns match, the first is used.
IDENTIFIERS = (
    Identifier(
        "email",
        rf"{WORD_CHARACTER}[\p{{LC}}\d._%+-]{{0,255}}+@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}\.\p{{LC}}{{2,24}}",
        value="lower(mention)",
        surrogate=f"concat({scramble_text(f'left(value, length(value) - length({_TOP_LEVEL_DOMAIN}))')}, {_TOP_LEVEL_DOMAIN})",
    ),
    Identifier(
        "secret",
        rf"""(?:{_SECRET_NAME}|Bearer )(?:["']?{_WEB_TOKEN}|(?:["']|(?=[A-Za-z_+/-]{{0,64}}+\d))[\w+/-]{{8,}}+)"""
        rf"|{_KEY_PREFIX}[A-Za-z0-9]{{10}}[\w-]{{6,}}+|{_WEB_TOKEN}",
        value=f"regexp_replace(mention, {literal(_SECRET_PREFIX)}, '')",
        surrogate=f"if(value RLIKE '^[0-9a-fA-F-]+$', {scramble_text('value', _HEX_GROUPS)}, {scramble_text('value')})",
    ),
    Identifier(
        "ipv4",
        rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        "mention",
        _ipv4_surrogate(),
    ),
    Identifier(
        "ipv6",
        rf"\p{{XDigit}}{{4}}(?=:)(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        value="lower(mention)",
        surrogate=scramble_text("value", _HEX_GROUPS),
        is_valid="value RLIKE '[0-9]'",
    ),
    Identifier(
        "mac",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})",
        value="lower(mention)",
        surrogate=scramble_text("value", _HEX_GROUPS),
    ),
    Identifier(
        "card",
        r"(?=[2-6])(?<!\d[.,])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        value=_MENTION_DIGITS,
        surrogate=_card_number_surrogate(),
        is_valid=f"{_luhn_sum('value')} % 10 = 0",
        separated=True,
    ),
    Identifier(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        value="replace(mention, ' ', '')",
        surrogate=_iban_surrogate(),
        is_valid=f"{_modulo_97('concat(substr(value, 5), left(value, 4))')} = 1",
        separated=True,
    ),
    Identifier(
        "ssn",
        r"\d{3}-\d\d-\d{4}(?!-\d)",
        _MENTION_DIGITS,
        scramble_text("value", [_DIGITS]),
        separated=True,
    ),
    # Normalize to the last ten digits so a phone number matches with or without its country code.
    Identifier(
        "phone",
        r"(?=[+(\d])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]?|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d\d)(?:[ .-]?\d){6,10}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{4})(?![.-]\d)",
        value=f"right({_MENTION_DIGITS}, 10)",
        surrogate=scramble_text("value", [_DIGITS]),
        separated=True,
    ),
    Identifier(
        "address",
        rf"{_HOUSE_NUMBER}(?: {_STREET_NAME}{_STREET_AFTER_NAME}|,?{_STREET_AFTER_NUMBER}{_STREET_NAME})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}?{_STREET_NAME_SUFFIX}|{_STREET_BEFORE_NAME}{_STREET_NAME},? )"
        rf"{_HOUSE_NUMBER}(?![ ./-]?\d|[\w.%+-]{{0,255}}+@)",
        value="mention",
        surrogate=_street_address_surrogate(),
    ),
)
