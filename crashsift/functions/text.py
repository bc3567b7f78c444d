"""Text columns arrive as raw bytes from the statistical-package files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Leading or trailing runs of Unicode white space (tabs, line breaks, no-break
# spaces and the other White_Space code points).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def clean_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8 and strip surrounding white space.

    Each maximal invalid byte sequence becomes one U+FFFD, as the Unicode
    standard recommends; inner white space, case and other characters stay.
    Null stays null and an all-blank value gives the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.make_valid_utf8(c.cast("string")), _EDGE_SPACE, "")


def as_text(df: DataFrame, name: str) -> Column:
    """The column ``name`` as clean text, whether stored as bytes or as text.

    Typed tables already hold clean strings, so only byte columns are decoded.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, BinaryType):
        return clean_text(df[name]).alias(name)
    if isinstance(dtype, StringType):
        return df[name]
    return df[name].cast("string").alias(name)
