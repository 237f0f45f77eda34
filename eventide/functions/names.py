"""Names of people, however they are written."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column

from eventide.operators.udfs import map_rows

#: The characters with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def name_key(name: Column) -> Column:
    """The form in which equal names agree: compatibility characters and letter
    case folded, ``family, given`` turned round, spaces evened out. Spark has no
    function for Unicode normal forms or full case folding."""
    spaces = re.compile(WHITE_SPACE)

    # Defined here, so that it travels with the job to executors without this package.
    def keys(names: pd.Series) -> pd.Series:
        def key(text: str | None) -> str | None:
            if text is None:
                return None
            text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())
            if text.count(",") == 1:
                family, given = text.split(",")
                text = f"{given} {family}"
            return spaces.sub(" ", text).strip(" ")

        return names.map(key)

    return map_rows(name, keys, "string")
