"""Masking of sensitive text as native column expressions.

All lengths count Unicode code points. Null stays null everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR = "*"


def _stars(n: Column) -> Column:
    return F.repeat(F.lit(STAR), F.greatest(n, F.lit(0)))


def mask_email(c: Column) -> Column:
    """Keep the first and last characters of the local part and the whole domain.

    The address is split at its last ``@``. A local part of more than two
    characters keeps its first and last characters with stars between; one or
    two characters give the first character and one star; an empty local part
    gives one star. Empty text or text without ``@`` is returned unchanged.
    """
    domain = F.substring_index(c, "@", -1)
    local = F.substring(c, F.lit(1), F.char_length(c) - F.char_length(domain) - F.lit(1))
    n = F.char_length(local)
    masked_local = (
        F.when(n > 2, F.concat(F.left(local, F.lit(1)), _stars(n - 2), F.right(local, F.lit(1))))
        .when(n >= 1, F.concat(F.left(local, F.lit(1)), F.lit(STAR)))
        .otherwise(F.lit(STAR))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        ~c.contains("@"), c
    ).otherwise(F.concat(masked_local, F.lit("@"), domain))


def mask_phone(c: Column) -> Column:
    """Star every character except the last four; four or fewer are unchanged."""
    n = F.char_length(c)
    return F.when(n > 4, F.concat(_stars(n - 4), F.right(c, F.lit(4)))).otherwise(c)


def mask_text(c: Column) -> Column:
    """Keep the first and last characters, star the rest; two or fewer unchanged."""
    s = c.cast("string")
    n = F.char_length(s)
    return F.when(n > 2, F.concat(F.left(s, F.lit(1)), _stars(n - 2), F.right(s, F.lit(1)))).otherwise(s)


def mask_financial(c: Column) -> Column:
    """Four stars, then the last four characters of the value's text form."""
    s = c.cast("string")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("****"), F.right(s, F.lit(4))))


def masker_for(column_name: str):
    """The masking rule chosen from a column's name: email, phone, or generic."""
    name = column_name.lower()
    if "email" in name:
        return mask_email
    if "phone" in name:
        return mask_phone
    return mask_text
