"""String expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, trim, when


def trim_and_lower_ascii(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase A-Z. Non-ASCII letters are left unchanged."""
    trimmed = trim(text)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
