"""Text folding and tokenising as Spark column expressions.

Two uses share one folding rule:

* identity keys for usernames and emails: equal ignoring case and accents
  (NFC and NFD spellings equal, ``đ`` equal to ``d``) but not spaces;
* search terms: folded text split into runs of letters, digits and ``_``.

Folding is lower-casing, dropping combining marks (which covers decomposed
text) and mapping each precomposed letter to its base letter. The mapping
table is derived from Unicode canonical decompositions at import time, so the
whole expression stays inside the JVM (no Python UDF). Korean syllables have no
base letter: spelled as two or three conjoining letters, they are composed first.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose base letter is not reached by canonical decomposition but
# which fold all the same: Vietnamese and Latin d with stroke.
_EXTRA_FOLDS = {"đ": "d", "Đ": "D"}

MIN_TERM_LENGTH = 3
MAX_TERM_LENGTH = 84
TERM_PATTERN = r"[\p{L}\p{N}_]+"
_MARKS = r"\p{M}+"
_SYLLABLE = "[\u1100-\u1112][\u1161-\u1175][\u11a8-\u11c2]?"


def _decomposition_fold_table() -> tuple[str, str]:
    """Pairs (precomposed letter, base letter) for all of Unicode.

    A code point folds when its canonical decomposition (NFD) is one base
    character followed only by combining marks.
    """
    sources, targets = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base, rest = nfd[0], nfd[1:]
        if unicodedata.combining(base) or any(not unicodedata.category(r).startswith("M") for r in rest):
            continue
        sources.append(ch)
        targets.append(base)
    for ch, base in _EXTRA_FOLDS.items():
        sources.append(ch)
        targets.append(base)
    return "".join(sources), "".join(targets)


FOLD_FROM, FOLD_TO = _decomposition_fold_table()


def compose_syllables(text: Column) -> Column:
    """Korean syllables spelled as conjoining letters, each as its one character.

    A syllable's code follows from the numbers of its leading consonant, vowel and
    trailing consonant.
    """

    def composed(piece: Column) -> Column:
        lead, vowel, tail = (F.ascii(F.substring(piece, i, 1)) for i in (1, 2, 3))
        code = ((lead - 0x1100) * 21 + vowel - 0x1161) * 28 + F.when(tail > 0, tail - 0x11A7).otherwise(0) + 0xAC00
        return F.when(piece.rlike(f"^{_SYLLABLE}$"), F.decode(F.unhex(F.hex(code)), "UTF-16BE")).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s){_SYLLABLE}|[^\u1100-\u1112]+|."), F.lit(0))
    return F.when(text.rlike(_SYLLABLE), F.array_join(F.transform(pieces, composed), "")).otherwise(text)


def fold(col: Column | str) -> Column:
    """Lower-case, drop combining marks and map accented letters to their base."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(compose_syllables(F.lower(c)), _MARKS, ""), FOLD_FROM, FOLD_TO)


def identity_key(col: Column | str) -> Column:
    """Comparison key of a username or email: case and accents ignored, spaces kept."""
    return fold(col)


def terms(col: Column | str, min_len: int = MIN_TERM_LENGTH, max_len: int = MAX_TERM_LENGTH) -> Column:
    """Array of search terms of a text column, in order, repeats kept."""
    tokens = F.regexp_extract_all(fold(col), F.lit(TERM_PATTERN), 0)
    return F.filter(tokens, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def py_fold(text: str) -> str:
    """The same folding in plain Python, for small driver-side inputs such as a query string."""
    composed = re.sub(_SYLLABLE, lambda found: unicodedata.normalize("NFC", found[0]), text.lower())
    stripped = "".join(ch for ch in composed if not unicodedata.category(ch).startswith("M"))
    return stripped.translate(str.maketrans(FOLD_FROM, FOLD_TO))
