"""Text jobs over whole post tables: HTML extraction, request truncation, signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.functions.hashing import minhash, token_hashes
from fedtox.functions.text import html_to_text, token_set, truncate_utf8


def extract_plaintext(df: DataFrame, col: str = "content", keep_source: bool = False) -> DataFrame:
    """Add ``plaintext``, the main-content text of the HTML in ``col``; drop ``col`` unless kept."""
    out = df.withColumn("plaintext", html_to_text(F.col(col)))
    return out if keep_source else out.drop(col)


def truncate_for_request(df: DataFrame, col: str = "plaintext", max_bytes: int = 20400, step: int = 10) -> DataFrame:
    """Add the request copy of the text cut to the byte budget; the stored text is unchanged.

    Adds ``request_text``, ``chars_kept``, ``bytes_kept`` and ``truncated``.
    """
    cut, kept = truncate_utf8(F.col(col), max_bytes, step)
    return (
        df.withColumn("request_text", cut)
        .withColumn("chars_kept", kept)
        .withColumn("bytes_kept", F.octet_length("request_text").cast("int"))
        .withColumn("truncated", F.col("chars_kept") < F.char_length(col))
    )


def minhash_signatures(df: DataFrame, col: str = "plaintext", num_perm: int = 64, seed: int = 1, keep_tokens: bool = False) -> DataFrame:
    """Add ``minhash``, the signature of the set of white-space-separated tokens, and ``n_tokens``."""
    out = df.withColumn("_tokens", token_set(F.col(col))).withColumn("_hashes", token_hashes(F.col("_tokens")))
    out = out.withColumn("n_tokens", F.size("_tokens").cast("int")).withColumn("minhash", minhash(F.col("_hashes"), num_perm, seed))
    out = out.drop("_hashes")
    return out.withColumnRenamed("_tokens", "tokens") if keep_tokens else out.drop("_tokens")
