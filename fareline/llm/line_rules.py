"""Line-first quality cleaning of documents.

Every line is judged on its own: a line without closing punctuation, a navigation
or separator line, a line of symbols, a shouted line, one word over and over, a
boilerplate phrase in a short line or a line seen before is removed. A document is then rejected
when the lines it has left hold too little of its text.

Words are runs of characters other than space, tab and the line-break controls
(0x20, 0x09-0x0D). NULL and empty texts have no words and fail the base rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fareline.llm.common import map_texts, text_rows

CLOSING_MARKS = tuple(".!?:;…。！？\"'”’»)")
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
BOILERPLATE = re.compile(
    r"lorem ipsum|javascript|cookie policy|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|click here|read more|sign up|log ?in to|subscribe to our",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words unless said otherwise."""

    min_words: int = 50
    prose_words: int = 10  # a line of so many words with a sentence end inside needs no closing mark
    max_repeated_words_pct: int = 50
    max_symbols_per_word: float = 0.1
    max_separator_share: float = 0.2
    max_shouted_share: float = 0.3
    min_distinct_share: float = 0.2
    distinct_from_words: int = 10
    distinct_window: int = 200  # distinct words are counted in stretches of so many, as their share falls with length
    words_per_phrase: int = 20  # a boilerplate phrase condemns a line of up to so many words, two phrases twice as many
    min_kept_text_pct: int = 50


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_removed_lines long, kept_chars long, clean_text string"
)


def repeated_word_count(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, each counted once."""
    covered = bytearray(len(words))
    first_at: dict[tuple[bytes, bytes, bytes], int] = {}
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first_at.setdefault(window, i)
        if j != i:
            covered[i : i + 3] = b"\1\1\1"
            covered[j : j + 3] = b"\1\1\1"
    return covered.count(1)


def distinct_words(words: list[bytes], window: int) -> int:
    """The distinct words of each stretch of ``window`` words, added up."""
    return sum(len(set(words[i : i + window])) for i in range(0, len(words), window))


def failed_rule(line: str, rules: LineRules) -> str | None:
    """The first rule that a line with words breaks, or None."""
    words = line.encode().split()
    n = len(words)
    if not line.rstrip(WHITE_SPACE).endswith(CLOSING_MARKS) and not (n >= rules.prose_words and ". " in line):
        return "punctuation"
    if (line.count("|") + line.count(" > ") + line.count(" » ")) > rules.max_separator_share * n:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > max(1, rules.max_symbols_per_word * n):
        return "symbols"
    if line.count("!!") > rules.max_shouted_share * n:
        return "shouting"
    if n >= rules.distinct_from_words and distinct_words(words, rules.distinct_window) < rules.min_distinct_share * n:
        return "repetition"
    if n <= rules.words_per_phrase * len(BOILERPLATE.findall(line)):
        return "boilerplate"
    return None


def judge(text: str, rules: LineRules) -> tuple:
    """The result columns of one text, in the order of ``SCHEMA``."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    repeated = repeated_word_count(words)
    seen: set[str] = set()
    kept: list[str] = []
    n_lines = duplicates = kept_chars = all_chars = 0
    for line in text.split("\n"):
        if not line.strip(WHITE_SPACE):
            kept.append(line)
            continue
        n_lines += 1
        all_chars += len(line)
        if line in seen:
            duplicates += 1
            continue
        seen.add(line)
        if failed_rule(line, rules) is None:
            kept.append(line)
            kept_chars += len(line)
    n_kept = len([x for x in kept if x.strip(WHITE_SPACE)])
    base_failed = n < rules.min_words or 100 * repeated > rules.max_repeated_words_pct * n
    passed = not base_failed and 100 * kept_chars >= rules.min_kept_text_pct * all_chars
    return (
        n,
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated,
        base_failed,
        passed,
        n_lines,
        n_lines - n_kept,
        kept_chars,
        "\n".join(kept) if passed else None,
    )


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: bool = False,
) -> DataFrame:
    """One row per document: its counts, whether it is kept, and its text without the failed lines.

    ``clean_text`` is NULL for rejected documents. Repeated rows give repeated results.
    ``carry`` adds the other columns as the struct ``carried``.
    """
    return map_texts(text_rows(docs, id_col, text_col, carry), lambda texts: [judge(t, rules) for t in texts], SCHEMA)
