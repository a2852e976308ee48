"""Text Column expressions for names, keys and word-list tokens.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a word-list loader trims from a token: space, tab, LF, CR, NUL, VT.
LOADER_BLANKS = " \t\n\r\x00\x0b"
# Characters trimmed from staff name parts: the loader's set plus no-break space.
NAME_BLANKS = LOADER_BLANKS + "\u00a0"

# A Cyrillic letter as the word-list loaders look for it.
CYRILLIC_LETTER = "[а-яА-ЯёЁ]"
# Any character of the Cyrillic block (U+0400 to U+04FF) and any Latin letter.
CYRILLIC_BLOCK = "[\u0400-\u04ff]"
LATIN_LETTER = "[A-Za-z]"

# Latin letters that look like Cyrillic ones, and the Cyrillic letters they stand for.
LATIN_LOOKALIKES = "aceopxyABCEHKMOPTXY"
CYRILLIC_FOR_LOOKALIKES = "асеорхуАВСЕНКМОРТХУ"

# Feminine surname rule: these masculine endings become "ая"; any other gets "а".
ADJECTIVAL_ENDINGS = ("ий", "ый")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str, chars: str = NAME_BLANKS) -> Column:
    """Trim the given blank characters from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def strip_token(c: Column | str) -> Column:
    """Trim a word-list token the way the loaders do."""
    return strip_blanks(c, LOADER_BLANKS)


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def clean_part(c: Column | str) -> Column:
    """A name part trimmed of surrounding blanks; NULL when nothing is left."""
    return blank_to_null(strip_blanks(c))


def fold_key(c: Column | str) -> Column:
    """Comparison key of a name: lower case with ё read as е."""
    return F.translate(F.lower(_col(c)), "ё", "е")


def department_name_key(c: Column | str) -> Column:
    """Unique-name key of a department: trailing blanks dropped, then folded."""
    return fold_key(F.rtrim(_col(c)))


def initial(c: Column | str) -> Column:
    """First character and a dot; NULL stays NULL and '' gives '.'."""
    return F.concat(F.substring(_col(c), 1, 1), F.lit("."))


def feminine_surname(c: Column | str) -> Column:
    """The loader's suffix rule for the feminine form of a surname."""
    c = _col(c)
    ending = F.substring(c, -2, 2)
    return (
        F.when(
            (F.char_length(c) >= 2) & ending.isin(*ADJECTIVAL_ENDINGS),
            F.concat(F.substring(c, F.lit(1), F.char_length(c) - 2), F.lit("ая")),
        )
        .otherwise(F.concat(c, F.lit("а")))
    )


def has_cyrillic_letter(c: Column | str) -> Column:
    return _col(c).rlike(CYRILLIC_LETTER)


def is_mixed_script(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(CYRILLIC_BLOCK) & c.rlike(LATIN_LETTER)


def capitalise_parts(c: Column) -> Column:
    """Upper-case the first letter of each part between hyphens or spaces."""
    parts = F.split(c, "(?<=[- ])", -1)
    fixed = F.transform(
        parts,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, F.lit(2), F.char_length(p)))),
    )
    return F.array_join(fixed, "")


def clean_name(c: Column | str) -> Column:
    """Normalised spelling of a name part (idempotent).

    Surrounding blanks are trimmed and inner runs of blanks become one space;
    in a value with a Cyrillic letter, Latin look-alikes become Cyrillic; each
    part between hyphens or spaces is capitalised.  Empty results are NULL.
    """
    blank_class = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in NAME_BLANKS) + "]+"
    trimmed = F.regexp_replace(strip_blanks(c), blank_class, " ")
    script_fixed = F.when(
        trimmed.rlike(CYRILLIC_BLOCK), F.translate(trimmed, LATIN_LOOKALIKES, CYRILLIC_FOR_LOOKALIKES)
    ).otherwise(trimmed)
    return blank_to_null(capitalise_parts(script_fixed))
