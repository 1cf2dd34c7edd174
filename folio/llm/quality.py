"""Line-first cleaning: drop bad lines, then documents that lose too much.

Every line is judged on its own. What fails (menus, link lists, notices,
lines made of symbols or shouting) is removed; a document is rejected when
more than half of its text went, or when it is too short or too repetitive.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

SENTENCE_END = re.compile(r"[.!?…。！？:;][\"'”’»)\]]*$")
SEPARATORS = re.compile(r"[|•·»›]|(?<=\s)[>/-](?=\s)")
MARK_RUN = re.compile(r"[#*$%&!?=~^_+<>|\\-]{2,}")
#: Phrases of notices. Those of one named group count as one sign, as they often stand together in prose.
NOTICE = re.compile(
    r"\b(?:all rights reserved|privacy policy|terms of (?:use|service)|enable javascript|click here|read more|share on|"
    r"licensed under|(?:apache|bsd|mit|general public) license|creative commons|lorem ipsum|"
    r"(?P<account>sign (?:in|up)|log ?in)|(?P<letters>subscribe|our newsletter)|"
    r"(?P<cookies>(?:uses?|accept|allow|enable) (?:all )?cookies|cookie (?:policy|settings|notice|preferences)))\b|"
    r"©|\bcopyright \(c\)", re.IGNORECASE)
NOTICE_WORDS = 30
LINK_WORDS = 8
SHORT_LINE = 5

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def is_notice(line: str, words: int, repeated: bool) -> bool:
    """Whether a line has a notice's phrase and a second sign that it isn't prose.

    That is another such phrase, the form of a link or a button, or a copy of
    the line further up.
    """
    signs = {found.lastgroup or found[0].lower() for found in NOTICE.finditer(line)}
    if not signs or len(signs) > 1 or repeated:
        return bool(signs)
    if words <= SHORT_LINE and NOTICE.match(line.lstrip()):
        return True
    return words <= LINK_WORDS and not SENTENCE_END.search(line.rstrip())


def line_fails(line: str, repeated: bool = False) -> bool:
    """Whether a line is a menu, a notice, a stray label or mere symbols."""
    words = len(line.split())
    if len(MARK_RUN.findall(line)) * 5 > words:
        return True
    if len(SEPARATORS.findall(line)) * 4 >= max(words, 8):
        return True
    if words <= NOTICE_WORDS and is_notice(line, words, repeated):
        return True
    return words < SHORT_LINE and not SENTENCE_END.search(line.rstrip())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str | None, keep_text: bool = False) -> tuple:
    """Counts, verdicts and, if asked for, the text without its failed lines."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    word_chars = len(text) - sum(map(text.count, BLANKS))
    seen, repeated, lost, kept_lines = set(), 0, 0, []
    for line in text.split("\n"):
        blank = not line.strip(BLANKS)
        copy = not blank and line in seen
        if not blank:
            repeated += copy
            seen.add(line)
        if not blank and line_fails(line, copy):
            lost += len(line) - sum(map(line.count, BLANKS))
        elif keep_text:
            kept_lines.append(line)
    repeats = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    kept = not base_failed and 100 * lost <= MAX_LOST_PERCENT * word_chars
    result = (len(words), word_chars, sum(map(text.count, SYMBOLS)), repeated, repeats, lost, base_failed, kept)
    return (*result, "\n".join(kept_lines)) if keep_text else result


SCHEMA = f"{COUNTS}, lost_chars long, base_failed boolean, kept boolean"


def _measured(text: Column, keep_text: bool) -> Column:
    schema = f"{SCHEMA}, text string" if keep_text else SCHEMA
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, keep_text) for t in texts], columns=names)

    # Declared so that a filter on the result doesn't measure every text again.
    return measures.asNondeterministic()(text)


def text_quality(text: Column) -> Column:
    """Counts and verdict of a text as a struct column.

    Words are runs of anything but ASCII white space. ``kept`` is false for
    ``base_failed`` texts (fewer than 50 words, or most words inside repeated
    three-word windows) and for those that lose more than half of their
    characters to failed lines. Null and empty texts have no words and fail.
    """
    return _measured(text, keep_text=False)


def cleaned_text(text: Column) -> Column:
    """Like ``text_quality``, with the text less its failed lines in ``text``."""
    return _measured(text, keep_text=True)
