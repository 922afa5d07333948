"""Names of people compared without case and accents."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Latin letters with accents, and the letters they are written on.
ACCENTED = {chr(c): base[0] for c in range(0xC0, 0x1F00) if (base := unicodedata.normalize("NFD", chr(c))) != chr(c) and base[0].isascii()}


def without_accents(text: Column) -> Column:
    """A text without combining marks and the accents of Latin letters."""
    return F.translate(F.regexp_replace(text, r"\p{M}", ""), "".join(ACCENTED), "".join(ACCENTED.values()))


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents and with single spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(without_accents(name)), r"(?U)\s+", " ")), F.lit(""))
