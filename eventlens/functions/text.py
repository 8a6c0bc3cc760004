"""Tokenising text lines for the word counts.

A line is split on the single space character U+0020 only; tabs, ideographic
spaces and punctuation stay inside tokens and nothing is case-folded.  Trailing
empty tokens are dropped while leading and inner ones are kept, so ``"a  b  "``
gives ``a, "", b`` and ``" a"`` gives ``"", a``.  An empty line is one empty
token and a non-empty line made only of spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(value: Column | str = "value") -> Column:
    """ARRAY<STRING> of the tokens of a line, computed JVM-side."""
    line = F.col(value) if isinstance(value, str) else value
    stripped = F.rtrim(line)
    return (F.when((stripped == "") & (line != ""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, " ", -1)))
