"""Column expressions for book text: file names, header fields, cleaning and tokenising.

Every function here returns a ``pyspark.sql.Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation on the JVM and never
crosses into Python.  Regular expressions use the Java dialect that Spark evaluates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark 4.1.2's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# in Spark's own order.  Kept as a constant so SQL engines without a Spark session can use it.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Header labels of a book file and the catalogue column each one fills.
HEADER_LABELS = {
    "title": "Title",
    "author": "Author",
    "language": "Language",
    "encoding": "Character set encoding",
}

# A header line: the label at the very start of a line (any case), a colon, and the value.
# The whitespace after the colon may cross line ends, so an empty label takes the next
# non-blank line; trailing whitespace is left out of the value.
HEADER_FIELD_PATTERN = r"(?mi)^{label}:\s*(.+?)\s*$"
# First standalone year from 1800 to 2099 on or after a "Release Date:" label.
RELEASE_YEAR_PATTERN = r"(?mi)^Release Date:\s*.*?(\b(18|19|20)\d{2}\b)"
# From a start marker through the next end marker and its closing asterisks.
MARKED_SPAN_PATTERN = r"(?s)\*{3} START OF.*?\*{3} END OF.*?\*{3}"
# The body between the first start marker line and the next end marker.
MARKED_BODY_PATTERN = r"(?s)\*{3} START OF.*?\*{3}(.*?)\*{3} END OF"

# Word-count job tokens: characters kept before splitting, and the separators.
WORD_KEEP_CLASS = r"[^A-Za-z \t\n\x0B\f\r]+"
WORD_SEPARATORS = r"[ \t\n\r\f]+"
# A line holding a character above U+0020 is not blank.
NON_BLANK_LINE = r"[^\x00-\x20]"
# Line terminators of a text file.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/`` or ``\\`` (the whole path when neither occurs)."""
    return F.regexp_extract(_col(path), r"([^/\\]*)$", 1)


def is_book_file_name(name: Column | str) -> Column:
    """True for names ending in ``.txt`` (case-sensitive) that are not hidden (``_`` or ``.``)."""
    n = _col(name)
    return n.endswith(".txt") & ~n.startswith("_") & ~n.startswith(".")


def blank_to_null(value: Column | str) -> Column:
    """Null when the value is missing or holds only whitespace."""
    v = _col(value)
    return F.when(v.rlike(r"\S"), v)


def header_field(text: Column | str, label: str) -> Column:
    """Value of the first ``label:`` header line in the text, or null."""
    pattern = HEADER_FIELD_PATTERN.format(label=label)
    return blank_to_null(F.regexp_extract(_col(text), pattern, 1))


def release_year(text: Column | str) -> Column:
    """Year from the first ``Release Date:`` line, as an int, or null when none is found."""
    digits = F.regexp_extract(_col(text), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def year_in_range(year: Column | str, lo: int, hi: int) -> Column:
    """True when the year is not null and lies in ``lo..hi`` inclusive."""
    y = _col(year)
    return y.isNotNull() & y.between(lo, hi)


def marked_body(text: Column | str) -> Column:
    """Text between the start and end markers, or the whole text when they are absent."""
    t = _col(text)
    return F.when(t.rlike(MARKED_BODY_PATTERN), F.regexp_extract(t, MARKED_BODY_PATTERN, 1)).otherwise(t)


def strip_marked_spans(text: Column | str) -> Column:
    """Delete every marker-to-marker span, keeping whatever lies outside them."""
    return F.regexp_replace(_col(text), MARKED_SPAN_PATTERN, "")


def _drop_stop_words(words: Column) -> Column:
    stop = list(ENGLISH_STOP_WORDS)
    return F.filter(words, lambda w: (w != "") & ~w.isin(stop))


def letter_words(text: Column | str) -> Column:
    """Lower-cased runs of ASCII letters, in order, every other character splitting words."""
    spaced = F.lower(F.regexp_replace(_col(text), r"[^A-Za-z]+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def clean_words(text: Column | str, mode: str = "documented") -> Column:
    """Cleaned word list of a book text with English stop words removed.

    ``documented`` keeps the body between the markers, turns everything but ASCII letters
    into separators and lower-cases.  ``literal`` deletes the marked span (header and
    licence stay) and turns everything but ``a-z`` into separators, so capitals are lost
    rather than folded.
    """
    if mode == "documented":
        spaced = F.lower(F.regexp_replace(marked_body(text), r"[^A-Za-z]+", " "))
    elif mode == "literal":
        spaced = F.regexp_replace(strip_marked_spans(text), r"[^a-z]+", " ")
    else:
        raise ValueError(f"unknown cleaning mode {mode!r}; use 'documented' or 'literal'")
    return _drop_stop_words(F.split(spaced, " "))


def is_nonblank_line(line: Column | str) -> Column:
    """True when the line holds at least one character above U+0020."""
    return _col(line).rlike(NON_BLANK_LINE)


def count_words(line: Column | str) -> Column:
    """Word-count job words of one line: case kept, non-letters deleted, split on whitespace.

    A vertical tab survives the deletion and does not split, so it stays inside a word.
    Blank lines give an empty list.
    """
    ln = _col(line)
    kept = F.regexp_replace(ln, WORD_KEEP_CLASS, "")
    words = F.filter(F.split(kept, WORD_SEPARATORS), lambda w: w != "")
    return F.when(is_nonblank_line(ln), words).otherwise(F.array().cast("array<string>"))


def raw_tokens(line: Column | str) -> Column:
    """Whitespace-separated tokens of a line with punctuation, digits and case kept."""
    return F.filter(F.split(_col(line), WORD_SEPARATORS), lambda w: w != "")


def text_lines(text: Column | str) -> Column:
    """Lines of a text split at LF, CR and CRLF, terminators removed."""
    return F.split(_col(text), LINE_BREAK)
