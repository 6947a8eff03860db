"""Text expressions for post masking and article cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.strip() and str.split() treat as white
# space: U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000 (Java regex class).
_WS_CHARS = (r"\u0009-\u000D\u001C-\u001F\u0020\u0085\u00A0\u1680"
             r"\u2000-\u200A\u2028\u2029\u202F\u205F\u3000")
WHITESPACE = f"[{_WS_CHARS}]"
NON_WHITESPACE = f"[^{_WS_CHARS}]"

MENTION_MASK = "@user"
LINK_MASK = "http"


# A token is a maximal run of characters other than U+0020; it starts at the
# beginning of the text or right after a space.
_TOKEN_START = "(?<![^ ])"


def mask_text(text: Column) -> Column:
    """Mask mentions and links before scoring.

    Splits on U+0020 only, so tabs, newlines and no-break spaces stay inside
    tokens and doubled spaces give empty tokens. A token that starts with '@'
    and is longer than one character becomes '@user'; otherwise one that starts
    with 'http' (case-sensitive) becomes 'http'. Null stays null. Written as
    two regular-expression replacements over whole tokens, which stay in
    generated code, rather than a split and a lambda over the tokens.
    """
    mentions = F.regexp_replace(text, _TOKEN_START + "@[^ ]+", MENTION_MASK)
    return F.regexp_replace(mentions, _TOKEN_START + "http[^ ]*", LINK_MASK)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip()."""
    return F.regexp_replace(text, rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def collapse_whitespace(text: Column) -> Column:
    """Make each run of white space one space and trim, as ' '.join(s.split())."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE}+", " "))


def is_nonblank(text: Column) -> Column:
    """True when the text holds at least one character that is not white space."""
    return text.rlike(NON_WHITESPACE)


def drop_blank(blocks: Column) -> Column:
    """Remove empty and white-space-only entries of an array of strings."""
    return F.filter(blocks, lambda b: is_nonblank(b))


def synopsis_clean(block: Column, skip: int = 8) -> Column:
    """Drop the first ``skip`` code points (the 'Synopsis' heading), then strip."""
    return strip_whitespace(F.substring(block, skip + 1, 2147483647))


def body_normalize(block: Column) -> Column:
    return collapse_whitespace(block)


ERROR_BODY = "ERR-RTF"


def body_fallback(blocks: Column, synopsis: Column | None = None) -> Column:
    """The article's News text from its non-blank blocks.

    The cleaned synopsis when there is one block or block 1 is exactly the
    error marker, else block 1 normalized. Later blocks are ignored.
    """
    syn = synopsis if synopsis is not None else synopsis_clean(F.get(blocks, 0))
    second = F.get(blocks, 1)
    return (F.when((F.size(blocks) == 1) | (second == F.lit(ERROR_BODY)), syn)
            .otherwise(body_normalize(second)))


def contains_phrase(text: Column, phrase: str) -> Column:
    """Case-insensitive substring match, as the search service applies a phrase."""
    return F.lower(text).contains(phrase.lower())


def ticker_mentions(text: Column) -> Column:
    """Tickers mentioned in a text, in upper case and each once: '$' and one to six
    ASCII letters, with no letter, digit, '_' or '$' touching them."""
    found = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9_$])\$([A-Za-z]{1,6})(?![A-Za-z0-9_$])"), F.lit(1))
    return F.array_distinct(F.transform(found, F.upper))
