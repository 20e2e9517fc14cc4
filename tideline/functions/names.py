"""String helpers for file paths, URLs and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CREDENTIALS_PATTERN = r"://[^/\s]*@"


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def strip_extension(path: Column | str) -> Column:
    """Remove the last file extension. Earlier dots, as in ``grid_0.25_202201.nc``, are preserved."""
    return F.regexp_replace(path, r"\.[^./]*\z", "")


def strip_credentials_col(text: Column | str) -> Column:
    """Remove the ``user:password@`` part from every URL in a string column."""
    return F.regexp_replace(text, _CREDENTIALS_PATTERN, "://")


def strip_credentials(url: str) -> str:
    """Apply :func:`strip_credentials_col`'s rule to a Python string, to keep credentials out of the query plan."""
    return re.sub(_CREDENTIALS_PATTERN, "://", url)


def normalize_col(name: Column | str) -> Column:
    """Lowercase a name and replace spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def normalize(name: str) -> str:
    """Normalize a column or table name using the same rule as :func:`normalize_col`."""
    return name.lower().replace(" ", "_")
