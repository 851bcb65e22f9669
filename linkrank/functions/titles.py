"""Title normalization for page-view counts.

Requested titles arrive as typed or linked: percent-encoded, with spaces,
stray spaces or a lower-case first letter.  Normalized, they compare byte
for byte with article titles.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ESCAPE_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def _decode_run(match: re.Match) -> str:
    text = match.group(0)
    raw = bytes(int(text[i + 1:i + 3], 16) for i in range(0, len(text), 3))
    out, i = [], 0
    while i < len(raw):
        for size in (1, 2, 3, 4):
            try:
                out.append(raw[i:i + size].decode("utf-8"))
            except UnicodeDecodeError:
                continue
            i += size
            break
        else:
            out.append(text[3 * i:3 * i + 3])
            i += 1
    return "".join(out)


def percent_decode_text(text: str | None) -> str | None:
    """Decode ``%XX`` runs as UTF-8; bytes that form no valid character stay
    as written.  ``+`` is an ordinary character."""
    if text is None or "%" not in text:
        return text
    return _ESCAPE_RUN.sub(_decode_run, text)


@F.pandas_udf(T.StringType())
def percent_decode(titles: pd.Series) -> pd.Series:
    return titles.map(percent_decode_text)


def stored_form(title: Column) -> Column:
    """Trim spaces, spaces to underscores, first letter upper."""
    underscored = F.replace(F.trim(title), F.lit(" "), F.lit("_"))
    return F.concat(F.upper(F.substring(underscored, 1, 1)),
                    F.substring(underscored, 2, 1 << 30))


def with_normal_title(rows: DataFrame, raw: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the title in ``raw`` percent-decoded and in its
    stored form.  Only rows whose title has a ``%`` go through Python."""
    encoded = F.coalesce(F.col(raw).contains("%"), F.lit(False))
    return (rows.where(~encoded).withColumn(name, stored_form(F.col(raw)))
            .unionByName(rows.where(encoded).withColumn(name, stored_form(percent_decode(F.col(raw))))))
