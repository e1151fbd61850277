"""Naive, character-by-character reference implementation of the cleaning rules, used to verify the Spark expressions."""

import re
import string
import unicodedata
from itertools import groupby, pairwise

SENTENCE_ENDS = set(".!?,;:")


def is_ascii_letter(character):
    return character in string.ascii_lowercase + string.digits


def is_any_letter(character):
    return unicodedata.category(character)[0] in "LMN"


def strip_links(text):
    """Return the text as a single line with URLs removed, and the number of URLs removed."""
    versions = [re.sub("[\n\t]", " ", text)]
    while "http" in versions[-1]:
        versions.append(re.sub("http[^ ]* ?", "", versions[-1], count=1))
    return versions[-1], len(versions) - 1


def normalized(text):
    return re.sub(r'[\s()\[\]{}"“”]+', " ", strip_links(text)[0]).strip(" ").lower()


def separated(text, is_letter=is_ascii_letter):
    text = normalized(text)
    trailing_punctuation = _punctuation_before_space(text, is_letter) - set("*+|^$\\")
    spaced = text.translate(
        {
            ord(char): f" {char} " if char in ".?" else f" {char}"
            for char in trailing_punctuation
        }
    )
    return re.sub(
        r"[^ ]\Z",
        lambda match: match[0] if is_letter(match[0]) else f" {match[0]}",
        spaced,
    )


def parsed(text, is_letter=is_ascii_letter):
    text = separated(text, is_letter)
    for direction in (1, -1):
        chars_to_remove = (
            _punctuation_before_space(text[::direction], is_letter) - SENTENCE_ENDS
        )
        text = "".join(
            character for character in text if character not in chars_to_remove
        )
    return re.sub(" +", " ", text).strip(" ")


def ngrams(parsed_text, n, legacy=False):
    result = []
    for is_delimiter, characters in groupby(parsed_text, SENTENCE_ENDS.__contains__):
        words = [] if is_delimiter else "".join(characters).split()
        windows = [words[start : start + n] for start in range(len(words) - n + 1)]
        if legacy and n == 3 and windows:
            windows[-1][1] = windows[-1][1][:-1]
        result += map("_".join, windows)
    return result


def terms(text):
    return (
        []
        if text is None
        else [ngram for n in (1, 2, 3) for ngram in ngrams(parsed(text), n)]
    )


def record(text, is_letter=is_ascii_letter, legacy=True):
    cleaned = parsed(text, is_letter)
    return cleaned, *(" ".join(ngrams(cleaned, n, legacy)) for n in (1, 2, 3))


def tokens(text):
    return [] if text is None else " ".join(record(text)[1:]).split(" ")


def _punctuation_before_space(text, is_letter):
    return {
        char
        for char, next_char in pairwise(text)
        if next_char == " " and char != " " and not is_letter(char)
    }
