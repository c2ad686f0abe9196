"""Content hashes in the dump's base-36 form.

The dump stores a revision's SHA-1 as a base-36 number (digits ``0-9a-z``) left-padded
to 31 characters. Spark computes the SHA-1 itself (``sha1`` over the UTF-8 bytes, as
hex); only the hex-to-base-36 rewrite of the 40-character digest runs in Python, in
Arrow batches, so page text never leaves the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BASE36_WIDTH = 31
_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


def hex_to_base36(hex_digest: str) -> str:
    n = int(hex_digest, 16)
    out = []
    while n:
        n, r = divmod(n, 36)
        out.append(_DIGITS[r])
    return "".join(reversed(out)).rjust(BASE36_WIDTH, "0")


@F.pandas_udf(StringType())
def _hex_to_base36(hex_digests: pd.Series) -> pd.Series:
    return hex_digests.map(lambda h: None if h is None else hex_to_base36(h))


def sha1_base36(text: Column | str) -> Column:
    """Base-36 SHA-1 of the UTF-8 bytes of ``text``; NULL for NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return _hex_to_base36(F.sha1(F.encode(col, "UTF-8")))
