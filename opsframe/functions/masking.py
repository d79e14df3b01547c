"""Masks and reversible sealing of personal-data columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(email: Column) -> Column:
    """Keep the domain, replace every character before the '@' with 'x'.
    Text without an '@' is replaced whole."""
    return F.when(email.contains("@"), F.regexp_replace(email, r"[^@](?=[^@]*@)", "x")).otherwise(
        F.regexp_replace(email, r"[\s\S]", "x"))


def mask_text(text: Column) -> Column:
    """Upper-case letters become 'X', other letters 'x', digits 'n'; anything
    else is kept. Letters and digits are Unicode classes, not just ASCII."""
    s = F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]", "x")
    s = F.regexp_replace(s, r"\p{Lu}", "X")
    return F.regexp_replace(s, r"\p{Nd}", "n")


def seal(value: Column, key: str) -> Column:
    """AES-GCM encryption of ``value`` with ``key`` (16, 24 or 32 bytes)."""
    return F.aes_encrypt(value, F.lit(key))


def unseal(sealed: Column, key: str) -> Column:
    """Inverse of ``seal``."""
    return F.aes_decrypt(sealed, F.lit(key)).cast("string")
