"""Pseudonymisation of user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PSEUDONYM_PREFIX = "u_"
PSEUDONYM_DIGITS = 12


def pseudonymise(
    user_id: Column | str, salt: str, digits: int = PSEUDONYM_DIGITS
) -> Column:
    """Build a pseudonym from the truncated, salted SHA-256 hex digest of a user id. Null ids stay null."""
    digest = F.sha2(F.concat(F.lit(salt), user_id), 256)
    return F.concat(F.lit(PSEUDONYM_PREFIX), F.substring(digest, 1, digits))
