"""Clean raw comments into *parsed text*.

1. Remove links: everything from a lowercase ``http`` through the next space.
2. Replace brackets, double quotes and all whitespace with single spaces, and lowercase the text.
3. Separate *punctuation*, meaning any character that is neither a space nor in the alphabet. If a punctuation
   character ends a word anywhere in a text, all its occurrences in that text are separated.
4. If a punctuation character is then adjacent to a space, remove all its occurrences in that text, unless it is a
   sentence or phrase delimiter.

Punctuation handling therefore depends on the whole text: ``don't`` keeps its apostrophe, except in a text that also
contains ``the dogs' toys``.

The steps are SQL strings so that DataFrame code and the SQL functions in ``functions.sql`` share one definition.
Each function takes the name of a string column and propagates nulls.
"""

import string
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr

from phrasemill.functions.chaining import chain, let

# Character sets used in cleaning, each written as the body of a regex character class.
SENTENCE_DELIMITERS = ".!?,;:"
NON_SPLITTING_PUNCTUATION = r"*+|^$\\"
BRACKETS_AND_QUOTES = r'()\[\]{}"'
CURLY_QUOTES = "“”"
ASCII_WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f"
OTHER_WHITE_SPACE = (
    r"\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


class Alphabet(Enum):
    """The set of characters treated as word characters.

    ASCII characters are listed individually because Java looks up single characters in a bit set, which is several
    times faster than testing ranges.
    """

    ASCII = string.ascii_lowercase + string.digits
    UNICODE = r"\p{L}\p{M}\p{N}"

    def sign(self, but: str = "") -> str:
        """Return a regex that matches one punctuation character, excluding those in ``but``."""
        return f"[^{self.value} {but}]"


_REPLACE_NEWLINES_AND_TABS = "replace(replace(text, chr(10), ' '), chr(9), ' ')"

# Removing a link joins the surrounding text, which can form a new "http" ("hthttp://a tp b"). Such texts are
# reprocessed word by word. A word without "p" never loses its trailing space, so the text splits into short
# independent segments.
_REMOVE_LINKS_WORD_BY_WORD = """array_join(transform(
    regexp_extract_all(text, r'(?:[^ p]*+p[^ ]*+ ?)*+[^ ]*+ ?', 0),
    run -> aggregate(split(run, r'(?<= )'), '', (kept, word) -> substring_index(kept || word, 'http', 1))), '')"""

_REMOVE_LINKS = let(
    "rest",
    "regexp_replace(text, r'http[^ ]* ?', '')",
    f"if(contains(rest, 'http'), {_REMOVE_LINKS_WORD_BY_WORD}, rest)",
)

# A single range check rejects most characters before the full character class is tested.
_REPLACE_UNICODE_SPACES_AND_QUOTES = rf"regexp_replace(text, r'[\x80-\x{{3000}}](?<=[{OTHER_WHITE_SPACE}{CURLY_QUOTES}])', ' ')"

# Consecutive spaces don't affect later steps, so they are collapsed only once, at the end.
_NORMALIZATION_STEPS = (
    f"if(contains(text, 'http'), {chain(_REPLACE_NEWLINES_AND_TABS, _REMOVE_LINKS)}, text)",
    f"if(length(text) < octet_length(text), {_REPLACE_UNICODE_SPACES_AND_QUOTES}, text)",
    f"lower(trim(regexp_replace(text, r'[{ASCII_WHITE_SPACE}{BRACKETS_AND_QUOTES}]', ' ')))",
)

_COLLAPSE_SPACES = "trim(regexp_replace(text, '  +', ' '))"


def parsed_text(column: str, alphabet: Alphabet = Alphabet.ASCII) -> Column:
    """Return the fully cleaned text: lowercase words and sentence delimiters, with single spaces."""
    return expr(parsed_text_sql(column, alphabet))


def parsed_text_sql(column: str, alphabet: Alphabet = Alphabet.ASCII) -> str:
    """Return the SQL expression for :func:`parsed_text`."""
    return chain(
        column,
        *_NORMALIZATION_STEPS,
        *_separate_punctuation_sql(alphabet),
        *_remove_detached_punctuation_sql(alphabet),
        _COLLAPSE_SPACES,
    )


def remove_links(column: str) -> Column:
    """Replace newlines and tabs with spaces and remove everything from a lowercase ``http`` through the next space."""
    return expr(chain(column, _REPLACE_NEWLINES_AND_TABS, _REMOVE_LINKS))


def link_count(column: str) -> Column:
    """Count the links that :func:`remove_links` removes. With a space appended, each removes exactly one space."""
    spaces_removed_sql = f"size(split(text, ' ')) - size(split({_REMOVE_LINKS}, ' '))"
    count_sql = chain(f"{_REPLACE_NEWLINES_AND_TABS} || ' '", spaces_removed_sql)
    return expr(chain(column, f"if(NOT contains(text, 'http'), 0, {count_sql})"))


def normalized_text(column: str) -> Column:
    """Remove links, brackets and double quotes, lowercase the text and collapse whitespace."""
    return expr(chain(column, *_NORMALIZATION_STEPS, _COLLAPSE_SPACES))


def outer_signs(normalized_col: str, alphabet: Alphabet = Alphabet.ASCII) -> Column:
    """Return an array of the distinct characters :func:`separate_punctuation` splits off throughout normalized text."""
    return expr(chain(normalized_col, _boundary_punctuation_sql(alphabet)))


def separate_punctuation(
    normalized_col: str, alphabet: Alphabet = Alphabet.ASCII
) -> Column:
    """Add a space before boundary and trailing punctuation in normalized text, and after boundary ``.`` and ``?``."""
    return expr(chain(normalized_col, *_separate_punctuation_sql(alphabet)))


def remove_detached_punctuation(
    separated_col: str, alphabet: Alphabet = Alphabet.ASCII
) -> Column:
    """Remove all occurrences of punctuation found next to a space in separated text, except sentence delimiters."""
    return expr(chain(separated_col, *_remove_detached_punctuation_sql(alphabet)))


def extract_removable_punctuation(
    column: str, alphabet: Alphabet = Alphabet.ASCII
) -> Column:
    """Return an array of all punctuation occurrences, excluding sentence delimiters."""
    return expr(
        chain(
            column,
            _extract_punctuation_sql(f"({alphabet.sign(but=SENTENCE_DELIMITERS)})"),
        )
    )


def _extract_punctuation_sql(pattern: str) -> str:
    """Return SQL that extracts the punctuation matched by the capture group of ``pattern`` from ``text``.

    Each match first skips plain text in one step, which takes half the time of trying the pattern at every position.
    """
    return f"array_remove(regexp_extract_all(text, r'(?s)[{Alphabet.ASCII.value} ]*(?:{pattern}|.?)', 1), '')"


def _boundary_punctuation_sql(alphabet: Alphabet) -> str:
    before_space_sql = _extract_punctuation_sql(
        f"({alphabet.sign(but=NON_SPLITTING_PUNCTUATION)}) "
    )
    return f"array_distinct({before_space_sql})"


def _separate_punctuation_sql(alphabet: Alphabet) -> list[str]:
    padded_sql = (
        "CASE sign WHEN '.' THEN ' . ' WHEN '?' THEN ' ? ' ELSE ' ' || sign END"
    )
    ends_with_punctuation = f"substr(text, -1) RLIKE r'{alphabet.sign()}'"
    return [
        f"aggregate({_boundary_punctuation_sql(alphabet)}, text, (spaced, sign) -> replace(spaced, sign, {padded_sql}))",
        f"if({ends_with_punctuation}, overlay(text PLACING ' ' FROM length(text) FOR 0), text)",
    ]


def _remove_detached_punctuation_sql(alphabet: Alphabet) -> list[str]:
    removable_pattern = alphabet.sign(but=SENTENCE_DELIMITERS)
    return [
        f"aggregate(array_distinct({_extract_punctuation_sql(pattern)}), text, (rest, sign) -> replace(rest, sign, ''))"
        for pattern in (f"({removable_pattern}) ", f"(?<= )({removable_pattern})")
    ]
