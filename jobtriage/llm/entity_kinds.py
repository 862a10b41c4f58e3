"""PII entity kinds, with Spark SQL expressions to detect each one and generate a realistic surrogate.

A mention consists of a preserved prefix, such as `password=` or a country code, and a `body` that is replaced.
`value` is the normalized body, independent of formatting. Surrogates are generated from `value`, a secret `seed`
and `spare`, which is 0 until several attempts have collided and then gradually expands the output space.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from jobtriage.functions.sql import array_of, case_when, literal, is_in
from jobtriage.llm.person_names import SCRIPTS, Script, stem_and_ending

# Inclusive code point ranges of the replacement letters for caseless scripts.
_LETTER_RANGES = {
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Han": (0x4E00, 0x4E4F),
    "Hangul": (0xAC00, 0xAC6F),
    "Hebrew": (0x05D0, 0x05EA),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
}
_PLAIN_LETTERS = [
    letters
    for script in SCRIPTS.values()
    for letters in (script.vowels, script.consonants)
]

# Replacement alphabets by character pattern. Character class (digit, vowel, consonant), case and script are preserved.
_DIGITS = {"[0-9]": string.digits}
_HEX_DIGITS = {**_DIGITS, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_ALL_ALPHABETS = {
    r"\p{N}": string.digits,
    **{
        f"[{letters}]": letters
        for letters in (*_PLAIN_LETTERS, *map(str.upper, _PLAIN_LETTERS))
    },
    **{rf"\p{{Is{name}}}": script.vowels for name, script in SCRIPTS.items()},
    **{
        rf"\p{{Is{name}}}": "".join(map(chr, range(first, last + 1)))
        for name, (first, last) in _LETTER_RANGES.items()
    },
    r"\p{L}": string.ascii_lowercase,
}

# Street types, German compound suffixes, and particles used inside street names.
_STREET_WORDS = {
    "English": "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace",
    "French": "allée avenue boulevard chemin impasse quai rue Rue",
    "German": "Allee Gasse Straße Strasse",
    "Spanish": "Avenida Calle Paseo Plaza",
    "Russian": r"переулок проспект улица ул\.",
}
_STREET_SUFFIXES = r"allee gasse platz straße strasse str\. weg"
_PARTICLES = "de del des du la"

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
# No mention starts with two lowercase words. Rejecting those first skips the other patterns for most prose.
MENTION_START = WORD_START + r"(?=[\p{L}\p{N}(+])(?!\p{Ll}++[,.]? \p{Ll})"
MENTION_END = f"(?:(?<=@)|{WORD_END})"


def regex_matches(text: str, pattern: str) -> str:
    """Build a SQL predicate that is true if `pattern` matches anywhere in `text`."""
    return f"{text} RLIKE {literal(pattern)}"


def regex_extract(text: str, pattern: str, group: int = 0) -> str:
    """Build SQL that extracts the first match in `text`, or an empty string if there is none."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def without(text: str, pattern: str) -> str:
    """Build SQL that removes all matches of `pattern` from `text`."""
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def any_of(*word_lists: str) -> str:
    """Build a regex alternation from whitespace-separated word lists."""
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


def _let(name: str, value: str, expression: str) -> str:
    """Bind `value` to `name` within `expression` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _random_int(upper_bound: str | int, salt: str | int) -> str:
    return f"int(pmod(xxhash64(seed, {salt}), {upper_bound}))"


def _random_char(alphabet: str, salt: str) -> str:
    return f"substr({literal(alphabet)}, {_random_int(len(alphabet), salt)} + 1, 1)"


def _randomize_chars(text: str, alphabets: Mapping[str, str] = _ALL_ALPHABETS) -> str:
    """Build SQL that resamples each character from the alphabet of the first pattern it matches."""
    replacement = case_when(
        (
            (regex_matches("c", pattern), _random_char(alphabet, "i"))
            for pattern, alphabet in alphabets.items()
        ),
        "c",
    )
    return f"array_join(transform(split({text}, ''), (c, i) -> {replacement}), '')"


def _luhn_remainder(digits: str) -> str:
    doubled = "(ascii(c) - 48) * 2 - if(c > '4', 9, 0)"
    terms = f"transform(split(reverse({digits}), ''), (c, i) -> if(i % 2 = 0, ascii(c) - 48, {doubled}))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _iban_remainder(rearranged_iban: str) -> str:
    step = "if(c > '9', rest * 100 + ascii(c) - 55, rest * 10 + ascii(c) - 48) % 97"
    return f"aggregate(split({rearranged_iban}, ''), 0, (rest, c) -> {step})"


def _widen_on_retry(text: str) -> str:
    """Build SQL that appends digits to a fixed-length value only after repeated collisions."""
    return f"concat({text}, repeat('0', spare DIV 4))"


def _format_seed_groups(n_groups: str, group_size: int) -> str:
    return f"array_join(transform(sequence(0, {n_groups} - 1), i -> substr(seed, {group_size} * i + 1, {group_size})), ':')"


def _generate_secret() -> str:
    padded = "concat(value, repeat('0', spare))"
    return f"if(value RLIKE '^[0-9a-fA-F-]+$', {_randomize_chars(padded, _HEX_DIGITS)}, {_randomize_chars(padded)})"


def _generate_email() -> str:
    # Preserve the top-level domain and reserved example domains.
    suffix_pattern = r"(?:(?<=[@.])example)?\.[^.]+$"
    randomized = _randomize_chars(
        f"concat(repeat('n', spare), {without('value', suffix_pattern)})"
    )
    return f"concat({randomized}, {regex_extract('value', suffix_pattern)})"


def _generate_card_number() -> str:
    digits = f"concat(left(value, 1), {_randomize_chars(_widen_on_retry('substr(value, 3)'), _DIGITS)})"
    return _let(
        "digits",
        digits,
        f"concat(digits, (10 - {_luhn_remainder('concat(digits, 0)')}) % 10)",
    )


def _generate_iban() -> str:
    check_digits = f"98 - {_iban_remainder('concat(account, left(value, 2), 0, 0)')}"
    iban = f"format_string('%s%02d%s', left(value, 2), {check_digits}, account)"
    return _let("account", _randomize_chars(_widen_on_retry("substr(value, 5)")), iban)


def _generate_ssn() -> str:
    area, group, serial = (
        f"1 + {_random_int(count, count)}" for count in (665, 99, 9999)
    )
    return f"format_string('%03d%02d%04d%s', {area}, {group}, {serial}, {_randomize_chars(_widen_on_retry(literal('')), _DIGITS)})"


def _generate_phone() -> str:
    remaining_digits = _randomize_chars(
        "concat(substr(value, 2), repeat('0', spare))", _DIGITS
    )
    return f"concat(2 + {_random_int(8, -1)}, {remaining_digits})"


def _generate_ipv4() -> str:
    octet = case_when(
        [
            ("spare > 0", f"1 + {_random_int(223, 'i')}"),
            ("length(part) = 1", f"1 + {_random_int(9, 'i')}"),
            ("length(part) = 2", f"10 + {_random_int(90, 'i')}"),
        ],
        f"100 + {_random_int('if(i = 0, 124, 155)', 'i')}",
    )
    # A corpus can nearly exhaust the IPv4 address space, so fall back to IPv6 after repeated collisions.
    address = (
        f"array_join(transform(split(value, '[.]'), (part, i) -> string({octet})), '.')"
    )
    return f"if(spare > 16, {_generate_ipv6()}, {address})"


def _generate_ipv6() -> str:
    randomized = (
        f"concat(left(value, 1), {_randomize_chars('substr(value, 2)', _HEX_DIGITS)})"
    )
    return (
        f"if(spare = 0, {randomized}, concat('2001:', {_format_seed_groups('7', 4)}))"
    )


def _generate_street_address() -> str:
    padded = "regexp_replace(value, '(?<=[0-9])(?![0-9])', repeat('0', spare))"
    randomized = _randomize_chars(padded, {**_ALL_ALPHABETS, r"\p{N}": "123456789"})
    preserved_suffix = regex_extract(
        "old",
        f"^{any_of(*_STREET_WORDS.values(), _PARTICLES)}$|{any_of(_STREET_SUFFIXES)}$",
    )
    word = _let(
        "kept", preserved_suffix, "concat(left(new, length(new) - length(kept)), kept)"
    )
    return f"array_join(zip_with(split(value, ' '), split({randomized}, ' '), (old, new) -> {word}), ' ')"


def _generate_name(gender: str) -> str:
    """Build SQL for a name stem in the value's script. `gender` is `female`, `male`, `given` (unknown) or `family`."""
    branches = [
        (
            regex_matches("value", rf"^\p{{Is{name}}}"),
            _generate_name_in_script(script, gender),
        )
        for name, script in SCRIPTS.items()
    ]
    return case_when(branches, _randomize_chars("concat(value, repeat('n', spare))"))


def _generate_name_in_script(script: Script, gender: str) -> str:
    """Build SQL that picks a known name with the value's declension, or a synthetic stem that takes any ending."""
    stems_by_ending: dict[str, list[str]] = {}
    for stem, ending in map(stem_and_ending, getattr(script, gender, "").split()):
        stems_by_ending.setdefault(ending, []).append(stem)
    pools = [
        (
            f"spare = 0 AND {is_in('value', stems) if len(stems_by_ending) > 1 else 'true'}",
            array_of(stems),
            len(stems),
        )
        for stems in stems_by_ending.values()
    ]
    syllable = f"concat({_random_char(script.consonants, '0, i')}, {_random_char(script.vowels, '1, i')})"
    prefix = f"array_join(transform(sequence(0, 1 + spare DIV 2), i -> {syllable}), '')"
    # Preserve the adjectival declension of Russian family names ending in -skiy and -tskiy.
    synthetic_stem = f"initcap(concat({prefix}, {literal(script.stem_endings[gender])}, {regex_extract('value', '[сц]к$')}))"
    return case_when(
        (
            (condition, f"{pool}[{_random_int(size, 0)}]")
            for condition, pool, size in pools
        ),
        synthetic_stem,
    )


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for an entity kind. Names have no pattern because they come from the corpus."""

    draw: str
    pattern: str | None = None
    lead_in: str = ""
    value: str = "body"
    valid: str = "true"
    written: str = "surrogate"


def _build_name_kind(gender: str) -> EntityKind:
    """Build a name kind that preserves the grammatical case `ending` and all-caps formatting."""
    return EntityKind(
        _generate_name(gender),
        written="if(body = upper(body), upper(surrogate || ending), surrogate || ending)",
    )


_COMPACT_BODY = without("body", "[^0-9A-Z]")
_RESTORE_LAYOUT = (
    "array_join(zip_with(split(body, '[0-9A-Z]'), split(surrogate, ''), "
    "(gap, c) -> concat_ws('', gap, c)), '')"
)
_RESTORE_CASE = (
    "array_join(zip_with(split(body, ''), split(surrogate, ''), "
    "(old, c) -> if(old != lower(old), upper(c), c)), '')"
)

_ASSIGNMENT_OPERATOR = r"""["']? ?[=:] ?["']?"""
_SECRET_LABEL = f"(?i:(?:api|access|auth|client|private|secret)[_-]?(?:key|secret|token)|secret|token){_ASSIGNMENT_OPERATOR}"
_PASSWORD_LABEL = f"(?i:passphrase|passwd|password|pwd){_ASSIGNMENT_OPERATOR}"
_USER_IN_URL = r"[a-z][a-z0-9+]{1,20}+://[^\s:/@]*+:"
# Well-known prefixes of common services' access keys and of JWTs.
_SECRET_PREFIX = r"(?:AKIA|ASIA|gh[opsur]_|sk-|xox[abprs]-|Bearer |eyJ)"
# A secret may have further dot-separated segments, as in a signed JWT.
_TRAILING_SEGMENTS = r"(?:\.[\w-]{8,}){0,4}"
# A labelled secret may contain special characters. It ends before trailing punctuation or the next parameter.
_SECRET_TAIL = r"""[^\s"'<>]*?(?=[.,;:)\]}]*+(?:[\s"'<>]|$)|[&;]\w++=)"""
_LABELLED_SECRET = rf"""(?<=["'])(?=[^\s"']{{0,200}}\d)[^\s"']{{8,}}|(?=[\w+/-]{{0,200}}\d)[\w+/-]{{8}}{_SECRET_TAIL}"""
# Passwords need not contain a digit, so exclude code (calls, indexing) and prose (several words after a colon).
_PASSWORD = (
    r"""(?<=["'])[^\s"',)+][^"'\r\n]{3,}(?=["']|$)"""
    rf"""|(?![\w.]*+[(\[])(?!(?<=: )\p{{L}}++,? \p{{Ll}})[^\s"'<>=]{{4}}{_SECRET_TAIL}"""
)
_PRIVATE_KEY_START = r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----"
_PHONE_LABEL = r"(?iu:fax|mobile?|phone|t[eé]l|t[eé]l[eé](?:fono?|phone))\.?:? "
# Match each country's exact IBAN length. Otherwise a trailing word such as EUR would invalidate the checksum.
_KNOWN_IBAN = "|".join(
    rf"{any_of(countries)}\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_OTHER_IBAN = r"[0-9A-Z]{4}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
_PLACE = r"\p{Lu}[\p{L}-]{1,40}"
_PLACE_AFTER_PARTICLES = (
    rf"(?:{any_of(_PARTICLES)} ){{0,2}}(?:[dl]')?{_PLACE}(?: {_PLACE})?"
)
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Fa-f]?"
_STREET_ADDRESSES = (
    rf"{_HOUSE_NUMBER} (?:{_PLACE} ){{1,3}}{any_of(_STREET_WORDS['English'])}(?! \p{{Lu}}\p{{Ll}})",
    rf"{_HOUSE_NUMBER},? {any_of(_STREET_WORDS['French'])} {_PLACE_AFTER_PARTICLES}",
    rf"{_PLACE}+ {any_of(_STREET_WORDS['German'])} {_HOUSE_NUMBER}",
    rf"(?={_PLACE}+\.? \d){_PLACE}{any_of(_STREET_SUFFIXES)} {_HOUSE_NUMBER}",
    rf"{any_of(_STREET_WORDS['Spanish'])} {_PLACE_AFTER_PARTICLES},? {_HOUSE_NUMBER}",
    rf"{any_of(_STREET_WORDS['Russian'])} {_PLACE},? {_HOUSE_NUMBER}",
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"

# Order matters: if several patterns match at the same position, the first takes precedence.
ENTITY_KINDS = {
    "email": EntityKind(
        pattern=r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        value="lower(body)",
        draw=_generate_email(),
        written=_RESTORE_CASE,
    ),
    "secret": EntityKind(
        pattern=rf"{_SECRET_LABEL}(?:{_LABELLED_SECRET})|{_PASSWORD_LABEL}(?:{_PASSWORD})|{_USER_IN_URL}[^\s/]+@"
        rf"|{_SECRET_PREFIX}[\w-]{{16,}}{_TRAILING_SEGMENTS}|{_PRIVATE_KEY_START}[\r\n0-9A-Za-z+/=]{{40,}}",
        lead_in=f"(?:{_USER_IN_URL}|{_SECRET_LABEL}|{_PASSWORD_LABEL}|{_PRIVATE_KEY_START})?{_SECRET_PREFIX}{{0,2}}",
        value=without("body", "@$"),
        draw=_generate_secret(),
        valid=regex_matches("value", r"(?s)[\p{L}\p{N}].*[\p{L}\p{N}]"),
        written=f"concat(surrogate, {regex_extract('body', '@$')})",
    ),
    "iban": EntityKind(
        pattern=rf"(?=[A-Z]{{2}}\d\d)(?:{_KNOWN_IBAN}|{_OTHER_IBAN})",
        value=_COMPACT_BODY,
        valid=f"{_iban_remainder('concat(substr(value, 5), left(value, 4))')} = 1",
        draw=_generate_iban(),
        written=_RESTORE_LAYOUT,
    ),
    "card": EntityKind(
        # Do not match a preceding year as the first digit group of the card number.
        pattern=r"(?=\d{4})(?!(?:19|20)\d\d(?: \d{4}){4})"
        r"(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5}|3[068]\d\d[ -]?\d{6}[ -]?\d{4})",
        value=_COMPACT_BODY,
        valid=f"{_luhn_remainder('value')} = 0",
        draw=_generate_card_number(),
        written=_RESTORE_LAYOUT,
    ),
    "social_security": EntityKind(
        pattern=r"\d{3}-\d\d-\d{4}",
        value=_COMPACT_BODY,
        draw=_generate_ssn(),
        written=_RESTORE_LAYOUT,
    ),
    "ipv4": EntityKind(
        pattern=rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        draw=_generate_ipv4(),
    ),
    "ipv6": EntityKind(
        pattern=rf"(?:[23]\p{{XDigit}}{{3}}|(?i:fe80|fd\p{{XDigit}}{{2}}))"
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        value="lower(body)",
        draw=_generate_ipv6(),
        written=_RESTORE_CASE,
    ),
    "mac_address": EntityKind(
        pattern=r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
        value="lower(body)",
        draw=f"if(spare = 0, {_randomize_chars('value', _HEX_DIGITS)}, {_format_seed_groups('6 + spare DIV 4', 2)})",
        written=_RESTORE_CASE,
    ),
    "phone": EntityKind(
        pattern=r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|(?<!\d )[2-9]\d\d \d{3}[ -]\d{4}(?![ .,]\d)"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}(?![.-]\d)"
        rf"|{_PHONE_LABEL}\(?0[1-9]\d{{0,3}}\)?(?:[ ./-]?\d){{5,9}}(?![./-]\d)",
        lead_in=rf"(?:\+(?:[17]|\d{{1,3}}(?=\D)|\d\d)|{_PHONE_LABEL}\(?0)",
        value=_COMPACT_BODY,
        draw=_generate_phone(),
        written=_RESTORE_LAYOUT,
    ),
    "street_address": EntityKind(
        pattern="|".join(_STREET_ADDRESSES), draw=_generate_street_address()
    ),
    **{
        f"{gender}_name": _build_name_kind(gender)
        for gender in ("female", "male", "given", "family")
    },
}

STRUCTURED_ENTITY_PATTERN = "|".join(
    kind.pattern for kind in ENTITY_KINDS.values() if kind.pattern
)


def dispatch_by_kind(field: str) -> str:
    """Build a CASE expression that selects the given `EntityKind` field based on the `kind` column."""
    return case_when(
        (f"kind = {literal(name)}", getattr(kind, field))
        for name, kind in ENTITY_KINDS.items()
    )


def classify_mention(mention: str) -> str:
    """Build SQL that returns the entity kind of a structured mention, or null for a name."""
    patterns = (
        (name, kind.pattern) for name, kind in ENTITY_KINDS.items() if kind.pattern
    )
    return case_when(
        (regex_matches(mention, f"^(?:{pattern})$"), literal(name))
        for name, pattern in patterns
    )


def extract_mention_prefix(mention: str) -> str:
    """Build SQL that extracts a mention's preserved prefix based on the `kind` column."""
    prefixes = {
        name: regex_extract(mention, f"^{kind.lead_in}")
        for name, kind in ENTITY_KINDS.items()
        if kind.lead_in
    }
    return case_when(
        ((f"kind = {literal(name)}", prefix) for name, prefix in prefixes.items()), "''"
    )
