"""Column functions that clean review text and split it into tokens.

Two cleaning modes exist:

* the *standard* mode (``clean_text``), which every feature set and model uses:
  greedy removal of self-closing markup per line, ASCII letters and spaces
  only, single spaces, lower case. It glues words that were separated by
  markup, newlines or punctuation and drops accented letters; feature sets
  and models are defined on it.
* the *safe* mode (``clean_text_safe``) turns tags and separators into
  spaces and keeps Unicode letters.

All functions are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark MLlib's default English stop-word list (StopWordsRemover,
# loadDefaultStopWords("english")), 181 words in its own order. Token
# comparison against it ignores case.
STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Patterns of the standard cleaning. A line ends at \n or \r, so the markup
# pattern may not cross either; it is greedy within the line.
SELF_CLOSING_MARKUP = r"<[^\n\r]*/>"
# Everything except A-Z, a-z and the space: the complement of [A-Za-z ]
# written as positive ranges (control characters, ! to @, [ to `, and {
# to the last code point). Java's matcher runs this form about ten times
# faster than the negated class, with the same matches.
NOT_ASCII_LETTER_OR_SPACE = r"[\x00-\x1F!-@\[-`{-\x{10FFFF}]+"
SPACE_RUN = r" {2,}"
# Patterns of the safe cleaning.
TAG = r"</?[A-Za-z!][^>]*>"
NOT_LETTER_RUN = r"\P{L}+"
# The standard tokenizer splits at non-word characters.
NON_WORD = r"\W"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c: Column | str) -> Column:
    """Delete, on each line, the span from the first ``<`` that has a ``/>``
    after it to the last ``/>`` (bounds included).

    The regex is only run on values that contain ``/>``: without one it
    cannot match, and skipping it avoids quadratic backtracking on long
    lines full of ``<`` (raw HTML).
    """
    c = _col(c)
    return F.when(c.contains("/>"), F.regexp_replace(c, SELF_CLOSING_MARKUP, "")).otherwise(c)


def keep_letters(c: Column | str) -> Column:
    """Delete every character except A-Z, a-z and the space U+0020."""
    return F.regexp_replace(_col(c), NOT_ASCII_LETTER_OR_SPACE, "")


def collapse_spaces(c: Column | str) -> Column:
    """Replace each run of two or more spaces by one space; no trimming."""
    return F.regexp_replace(_col(c), SPACE_RUN, " ")


def lowercase(c: Column | str) -> Column:
    """Unicode default lower case."""
    return F.lower(_col(c))


def clean_text(c: Column | str) -> Column:
    """Standard cleaning: strip markup, keep letters, collapse spaces,
    lower case, in that order."""
    return lowercase(collapse_spaces(keep_letters(strip_markup(c))))


def clean_text_safe(c: Column | str) -> Column:
    """Cleaning that keeps word boundaries and accented letters.

    Tags become a space, apostrophes are deleted (``don't`` -> ``dont``),
    every run of non-letters becomes one space, then lower case and trim.
    """
    c = F.regexp_replace(_col(c), TAG, " ")
    c = F.regexp_replace(c, "'", "")
    c = F.regexp_replace(c, NOT_LETTER_RUN, " ")
    return F.trim(F.lower(c))


def tokenize(c: Column | str, pattern: str = NON_WORD) -> Column:
    """Lower-case the text and split it at ``pattern``, dropping empty
    pieces; order and repeats are kept. A null text gives null."""
    return F.filter(F.split(F.lower(_col(c)), pattern), lambda t: t != "")


def remove_stop_words(tokens: Column | str, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Drop tokens found in ``stop_words`` ignoring case; keep order and
    repeats (unlike ``array_except``, which de-duplicates)."""
    words = [w.lower() for w in stop_words]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def split_spaces(c: Column | str) -> Column:
    """Split cleaned text at spaces, dropping empty pieces."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def standard_tokens(c: Column | str, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Tokens of raw text in the standard mode: clean, split at spaces,
    drop empty pieces and stop words, keeping order and repeats."""
    words = [w.lower() for w in stop_words]
    return F.filter(F.split(clean_text(c), " "), lambda t: (t != "") & ~t.isin(words))
