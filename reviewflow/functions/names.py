"""Quote, normalize and deduplicate column names read from source data."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from reviewflow.functions.text import normalize


def quoted(name: str) -> str:
    """Quote a name with backticks so Spark doesn't treat dots in CSV headers as field access."""
    return "`" + name.replace("`", "``") + "`"


def plain_name(name: str) -> str:
    """Normalize a name so it needs no quoting: ``'Review.Text'`` becomes ``'review_text'``."""
    return re.sub(r"\W", "_", name.strip().lower())


def plain_name_of(name: Column) -> Column:
    """Like :func:`plain_name`, for names in a column."""
    return regexp_replace(normalize(name), r"[^\p{L}\p{N}_]", "_")


def deduplicate_column_names(header: Sequence[str | None]) -> list[str]:
    """Make names unique, ignoring case, by suffixing empty or duplicate ones with their position."""
    names, seen = [], {""}
    for position, cell in enumerate(header, start=1):
        name = cell or ""
        while name.lower() in seen:
            name = f"{name}_{position}"
        names.append(name)
        seen.add(name.lower())
    return names
