"""Text cleaning and the ASCII matching keys used by every dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.layout import BRAND_KEY_LENGTH, CATEGORY_KEY_LENGTH, COUNTRY_KEY_LENGTH

# Runs of white space that the key turns into one space: space, tab, newline,
# vertical tab, form feed and carriage return (no-break space is not included).
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# One-to-one letter folding of the matching key: accented letters and the
# letters on the left map to the plain letters on the right, position by position.
FOLD_FROM = "àáâäãåçèéêëìíîïıñòóôöõøùúûüýÿşğł"
FOLD_TO = "aaaaaaceeeeiiiiinoooooouuuuyysgl"

# Letters that expand to two ASCII letters.
EXPANSIONS = [("ß", "ss"), ("œ", "oe"), ("æ", "ae")]

# Lower-case text that is its own key: words of key characters, one space apart.
NORMALISED = r"^(?:[a-z0-9:_\-]++ ?+)*+\z"

# Everything outside lower-case ASCII letters, digits, colon, underscore,
# hyphen and space is deleted from a key.
NOT_KEY_CHARACTER = r"[^a-z0-9:_\- ]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim the space character from both ends; empty text becomes null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def ascii_key(c: str | Column) -> Column:
    """Normalised ASCII matching key of free text.

    Lower-case, fold white space runs to one space, fold the listed accented
    letters, delete every other character outside ``[a-z0-9:_\\- ]`` and
    collapse and trim spaces. Letters outside the folding table are deleted,
    not transliterated, so wholly non-Latin text gives the empty string.

    Most brands and nearly all tags need no more than lower-casing. One match tells
    them apart, which costs far less than the replacements.
    """
    lowered = F.trim(F.lower(_col(c)))
    x = F.regexp_replace(lowered, WHITESPACE_RUN, " ")
    x = F.translate(x, FOLD_FROM, FOLD_TO)
    for letter, expansion in EXPANSIONS:
        x = F.replace(x, F.lit(letter), F.lit(expansion))
    x = F.regexp_replace(x, NOT_KEY_CHARACTER, "")
    x = F.regexp_replace(x, " +", " ")
    return F.when(lowered.rlike(NORMALISED), lowered).otherwise(F.trim(x))


def first_tag(c: str | Column) -> Column:
    """First element of a comma list: the text before the first comma.

    A value without a comma is its own first element; a value starting with a
    comma has an empty first element. Null stays null.
    """
    return F.split_part(_col(c), F.lit(","), F.lit(1))


def brand_key(brands: str | Column) -> Column:
    """Brand matching key: the brand text cut to 255 characters, keyed, cut again."""
    return F.substring(ascii_key(F.substring(_col(brands), 1, BRAND_KEY_LENGTH)), 1, BRAND_KEY_LENGTH)


def brand_name(brands: str | Column) -> Column:
    """Display name candidate of a brand: the brand text cut to 255 characters."""
    return F.substring(_col(brands), 1, BRAND_KEY_LENGTH)


def tag_key(tag: str | Column, length: int) -> Column:
    """Key of one tag: the ASCII key with every space removed, cut to ``length``."""
    return F.substring(F.replace(ascii_key(tag), F.lit(" "), F.lit("")), 1, length)


def category_key(categories_tags: str | Column) -> Column:
    """Category key of the first category tag."""
    return tag_key(first_tag(categories_tags), CATEGORY_KEY_LENGTH)


def country_key(countries_tags: str | Column) -> Column:
    """Country key of the first country tag."""
    return tag_key(first_tag(countries_tags), COUNTRY_KEY_LENGTH)


# Rules a key must pass to enter its dimension.
COUNTRY_CODE_PATTERN = r"^[a-z]{2}:[a-z0-9-]+$"


def valid_brand_key(key: str | Column) -> Column:
    """A brand key is kept when it has more than one character."""
    return F.length(_col(key)) > 1


def valid_category_key(key: str | Column) -> Column:
    """A category key is kept when it has more than three characters."""
    return F.length(_col(key)) > 3


def valid_country_key(key: str | Column) -> Column:
    """A country key is kept when it reads like ``en:france``."""
    return _col(key).rlike(COUNTRY_CODE_PATTERN)
