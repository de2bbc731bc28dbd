"""Text cleaning and tokenization helpers. Whitespace and letter matching is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def strip_lower(text: Column) -> Column:
    """Strip and lowercase text to normalize manually entered names for comparison."""
    return F.lower(strip(text))


def remove_chars(text: Column, chars: str = "!.") -> Column:
    """Remove all occurrences of each character in ``chars``."""
    for char in chars:
        text = F.replace(text, F.lit(char))
    return text


def title_case(text: Column) -> Column:
    """Capitalise each run of letters, so that ``o'neil-smith`` becomes ``O'Neil-Smith``."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs, lambda run: F.when(run.rlike(r"\A\p{L}"), F.initcap(run)).otherwise(run)
    )
    return F.array_join(cased, "")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def format_id(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` followed by ``number`` zero-padded to ``width`` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def split_words(text: Column) -> Column:
    """Split text on whitespace. Blank text produces an empty array."""
    return F.array_remove(F.split(text, r"(?U)\s+"), "")


def filter_long_words(words: Column, min_length: int = 4) -> Column:
    """Keep words with at least ``min_length`` code points."""
    return F.filter(words, lambda word: F.length(word) >= min_length)


def reverse_words(words: Column) -> Column:
    """Reverse the code points of each word."""
    return F.transform(words, F.reverse)
