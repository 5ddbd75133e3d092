"""Text normalization matching a store database: case- and accent-insensitive, whitespace-sensitive.

`fold` is the standard key for uniqueness checks, joins and grouping. For Latin, Greek and Cyrillic
letters, two strings have the same key if and only if they are equal under Spark's UNICODE_CI_AI
collation. Unlike that collation, it keeps whitespace types, control characters and symbols distinct.

`fold_letters` is the one-character-per-letter variant for LIKE and edit distances, where length
matters. The only difference is that it does not expand letters such as ß or æ.
"""

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    from_json,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    when,
)

# Precomposed accented letters all lie below the CJK ideographs. The other two ranges cover the
# Latin ligatures and the full-width letters.
_CHARACTERS = "".join(
    map(chr, [*range(0x3100), *range(0xFB00, 0xFB07), *range(0xFF41, 0xFF5B)])
)
_ALPHABETS = tuple(
    "LATIN GREEK CYRILLIC MODIFIER FULLWIDTH FEMININE MASCULINE MICRO".split()
)
_NON_LATIN1_UPPERCASE_PATTERN = r"[\p{IsUppercase}\p{IsTitlecase}&&[^\x00-\xff]]"

# Unicode collation mappings for letters whose Unicode decomposition gives a different result.
_COLLATION_MAP = {
    **{
        "ð": "d",
        "đ": "d",
        "ħ": "h",
        "ŀ": "l",
        "ł": "l",
        "ø": "o",
        "ͺ": "ι",
        "ґ": "г",
        "й": "й",
    },
    **{"æ": "ae", "œ": "oe", "ƍ": "zw", "ƾ": "ts", "ȸ": "db", "ȹ": "qp", "ϗ": "και"},
    **{"ʣ": "dz", "ʤ": "dʒ", "ʥ": "dʑ", "ʦ": "ts", "ʧ": "tʃ", "ʨ": "tɕ"},
    **{"ʩ": "fŋ", "ʪ": "ls", "ʫ": "lz"},
}
# Cyrillic short I is the only case where a diacritic produces a distinct letter.
_SHORT_I = ("и\u0306", "й")


def fold(text: Column | str) -> Column:
    """Lowercase and strip precomposed or combining accents: ñ to n, ø to o, ß to ss."""
    normalized = _normalize_letters(_to_column(text))
    expansions = _get_letter_expansions()
    replacements = from_json(
        lit(json.dumps([*expansions.items()])), "array<array<string>>"
    )
    expanded = aggregate(
        replacements, normalized, lambda acc, x: replace(acc, x[0], x[1])
    )
    return (
        when(_is_lowercase_ascii(text), _to_column(text))
        .when(_to_column(text).rlike(_build_expandable_char_pattern()), expanded)
        .otherwise(normalized)
    )


def fold_letters(text: Column | str) -> Column:
    """Normalize text like `fold`, but keep exactly one character per letter."""
    return when(_is_lowercase_ascii(text), _to_column(text)).otherwise(
        _normalize_letters(_to_column(text))
    )


def fold_letters_sql(expression: str) -> str:
    """Return the SQL equivalent of `fold_letters`, for use in SQL function bodies."""
    lowered = "replace(lower({}), '{}', '{}')".format(expression, *_SHORT_I)
    return r"translate(regexp_replace({}, r'\p{{M}}', ''), '{}', '{}')".format(
        lowered, *_table()
    )


def fold_constant(text: str) -> str:
    """Apply the `fold` normalization to a Python string."""
    return "".join(map(_expand_letter, fold_letters_constant(text)))


def fold_letters_constant(text: str) -> str:
    """Apply the `fold_letters` normalization to a Python string."""
    return "".join(map(_normalize_letter, text.lower().replace(*_SHORT_I)))


def full_name() -> Column:
    """Concatenate a customer's or seller's first name and both surnames, as stored."""
    return concat_ws(" ", "first_name", "surname1", "surname2")


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _is_lowercase_ascii(text: Column | str) -> Column:
    return ~_to_column(text).rlike(r"[A-Z\P{ASCII}]")


def _normalize_letters(text: Column) -> Column:
    # Lowercase Latin-1 via the translation table, as the first lower() call in a JVM takes seconds.
    lowered = when(text.rlike(_NON_LATIN1_UPPERCASE_PATTERN), lower(text)).otherwise(
        text
    )
    composed = replace(lowered, *map(lit, _SHORT_I))
    return translate(regexp_replace(composed, r"\p{M}", ""), *_table())


def _expand_letter(letter: str) -> str:
    """Expand a lowercase letter into its unaccented base letters."""
    if letter in _COLLATION_MAP:
        return _COLLATION_MAP[letter]
    is_alphabetic = letter.isalpha() and unicodedata.name(letter, "").startswith(
        _ALPHABETS
    )
    if not (is_alphabetic and letter in _CHARACTERS):
        return _strip_diacritics(letter, "NFD")
    return "".join(
        _COLLATION_MAP.get(char, char)
        for char in _strip_diacritics(letter, "NFKD").casefold()
    )


def _normalize_letter(letter: str) -> str:
    return (
        expanded
        if len(expanded := _expand_letter(letter)) < 2
        else _strip_diacritics(letter, "NFD")
    )


def _strip_diacritics(text: str, form: str) -> str:
    decomposed = unicodedata.normalize(form, text)
    stripped = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return unicodedata.normalize("NFC", stripped)


@cache
def _table() -> tuple[str, str]:
    """Build the `translate` table from Latin-1 and lowercase letters to their normalized forms."""
    letters = [char for char in _CHARACTERS if char <= "\xff" or char == char.lower()]
    mapping = {
        c: folded
        for c in letters
        if (folded := fold_letters_constant(c)) not in ("", c)
    }
    return "".join(mapping), "".join(mapping.values())


@cache
def _get_letter_expansions() -> dict[str, str]:
    letters = dict.fromkeys(fold_letters_constant(_CHARACTERS))
    return {
        char: expanded for char in letters if len(expanded := _expand_letter(char)) > 1
    }


@cache
def _build_expandable_char_pattern() -> str:
    return f"[{''.join(c for c in _CHARACTERS if len(fold_constant(c)) > 1)}]"
