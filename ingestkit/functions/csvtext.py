"""Field splitting of raw CSV lines, for checks that need the fields of a line as written.

The load itself reads files with Spark's CSV reader.  Checks on the text (field counts, headers,
quarantine reasons) need to see records the reader would silently pad or cut, so they split the
line with one regular expression on the JVM: a field is either a quoted run, with escaped or
doubled quotes inside, or a run of characters other than the delimiter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_pattern(delimiter: str, quote: str, escape: str) -> str:
    d, q, e = re.escape(delimiter), re.escape(quote), re.escape(escape)
    # "unrolled" loops with possessive quantifiers: the JVM's regex engine recurses once per
    # repetition of an alternation, which overflows the stack on fields of several KB
    if escape == quote:
        quoted = f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}"
    else:
        quoted = f"{q}[^{q}{e}]*+(?:{e}.[^{q}{e}]*+)*+{q}"
    # every field follows a delimiter; quoted text may be followed by stray text
    return f"{d}({quoted}[^{d}]*|[^{d}]*)"


def split_fields(line: Column, delimiter: str = ",", quote: str = '"', escape: str = "\\") -> Column:
    """The raw fields of one CSV line, quotes kept, as ``ARRAY<STRING>``."""
    pattern = _field_pattern(delimiter, quote, escape)
    # with a delimiter in front, an empty first field is found like any other
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(pattern), 1)


def unquote(field: Column, quote: str = '"', escape: str = "\\") -> Column:
    """Strip the surrounding quotes of a field and resolve escapes inside them."""
    q = re.escape(quote)
    inner = F.regexp_extract(field, f"(?s)^{q}(.*){q}$", 1)
    if escape == quote:
        resolved = F.regexp_replace(inner, q + q, quote)
    else:
        resolved = F.regexp_replace(inner, "(?s)" + re.escape(escape) + "(.)", "$1")
    return F.when(field.rlike(f"(?s)^{q}.*{q}$"), resolved).otherwise(field)


def field_count(line: Column, delimiter: str = ",", quote: str = '"', escape: str = "\\") -> Column:
    """Number of fields of a line after quote handling."""
    return F.size(split_fields(line, delimiter, quote, escape))
