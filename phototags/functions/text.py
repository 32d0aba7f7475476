"""Text expressions: stripping, URL hosts, labels and byte decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a class-list line: space, tab, CR, LF, FF, VT.
_EDGE_SPACE = r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def utf8_text(b: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def is_utf8(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))


def after_scheme(url: Column) -> Column:
    """The text after the first '://' (the whole text when there is none)."""
    return F.substring(url, F.instr(url, "://") + 3, F.lit(2**31 - 1))


def url_host(url: Column) -> Column:
    """Lower-cased text after the first '://' up to the next '/'; '' without a scheme."""
    host = F.substring_index(after_scheme(url), "/", 1)
    return F.when(F.instr(url, "://") > 0, F.lower(host)).otherwise(F.lit(""))


def score_label(cls: Column, score: Column) -> Column:
    """'<class> <score>' with the score rounded half-even to two decimals."""
    return F.concat_ws(" ", cls, F.format_string("%.2f", F.bround(score.cast("double"), 2)))
