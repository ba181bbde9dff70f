"""Column expressions for turning raw text into lines and terms.

Two tokenizer dialects exist because the word count and the co-occurrence
jobs read text differently:

* ``words``: maximal runs of characters other than space, tab, LF, CR and
  form feed.  Vertical tab and no-break space (U+00A0) stay inside terms.
* ``cooccurrence``: split at runs of space, tab, LF, vertical tab, form feed
  and CR, strip control characters (up to U+0020) from both ends of every
  piece and drop pieces that become empty.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator class of the word count dialect: space, tab, LF, CR, form feed.
WORD_TERM_PATTERN = r"[^ \t\n\r\f]+"

# Separator class of the co-occurrence dialect: space, tab, LF, VT, FF, CR.
COOCCURRENCE_SEPARATORS = r" \t\n\x0B\f\r"

# A co-occurrence term: a run of non-separators that starts and ends with a
# character above U+0020.  Matching this directly equals "split, strip control
# characters at both ends, drop empty pieces": the greedy middle part always
# reaches the last non-control character of its piece, so each piece yields at
# most one match.
COOCCURRENCE_TERM_PATTERN = (
    r"[^\x00-\x20](?:[^" + COOCCURRENCE_SEPARATORS + r"]*[^\x00-\x20])?"
)

# Characters up to U+0020 at either end of a string (Java's String.trim set).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

DIALECTS = ("words", "cooccurrence")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_terms(text: Column | str) -> Column:
    """Terms of ``text`` in the words dialect, in order, repeats kept."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_TERM_PATTERN), 0)


def cooccurrence_terms(text: Column | str) -> Column:
    """Terms of ``text`` in the co-occurrence dialect, in order, repeats kept."""
    return F.regexp_extract_all(_col(text), F.lit(COOCCURRENCE_TERM_PATTERN), 0)


def terms(text: Column | str, dialect: str) -> Column:
    """Terms of ``text`` in the named dialect (``words`` or ``cooccurrence``)."""
    if dialect == "words":
        return word_terms(text)
    if dialect == "cooccurrence":
        return cooccurrence_terms(text)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def trim_control(text: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends of ``text``."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def strip_final_line_ending(text: Column | str, lone_cr: bool = False) -> Column:
    """Remove one final LF or CRLF (and a final lone CR when ``lone_cr``)."""
    pattern = r"(?:\r\n|\r|\n)\z" if lone_cr else r"\r?\n\z"
    return F.regexp_replace(_col(text), pattern, "")


def split_lines(text: Column | str, lone_cr: bool = False) -> Column:
    """Lines of a whole text; a final line ending starts no new line.

    Lines end at LF or CRLF, and also at a lone CR when ``lone_cr``.  Empty
    lines inside the text are kept.  The empty text gives one empty line.
    """
    sep = r"\r\n|\r|\n" if lone_cr else r"\r?\n"
    return F.split(strip_final_line_ending(text, lone_cr), sep, -1)


def split_list_lines(text: Column | str, lone_cr: bool = False) -> Column:
    """Like :func:`split_lines`, but the empty text gives an empty list."""
    c = _col(text)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        split_lines(c, lone_cr)
    )


def trimmed_tags(text: Column | str) -> Column:
    """Tags of a tag file: one per LF/CRLF line, each trimmed; empty text has none."""
    return F.transform(split_list_lines(text), lambda t: trim_control(t))


def untrimmed_tags(text: Column | str) -> Column:
    """Tags of a tag file split at CRLF, LF or lone CR, untouched."""
    return split_list_lines(text, lone_cr=True)


def compat_tags(text: Column | str) -> Column:
    """Tags as the original feature job reads them.

    The text is split at LF or CRLF and the last piece is always dropped, so an
    unterminated final tag is lost; the remaining pieces are trimmed.
    """
    pieces = F.split(_col(text), r"\r?\n", -1)
    kept = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(kept, lambda t: trim_control(t))
