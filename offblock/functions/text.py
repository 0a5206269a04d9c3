"""String expressions for normalizing names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so non-ASCII characters are never mapped to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
