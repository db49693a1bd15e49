"""Term weighting schemes.

``tfidf``     (1 + log10 tf) * log10(N / df)
``df``        (1 + log10 df) * log10(N / df); ignores term frequency
``df_floor``  like ``df`` with N / df rounded down, so terms in over half the files get zero weight
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMES = ("tfidf", "df", "df_floor")


def validate_scheme(scheme: str) -> None:
    """Raise ``ValueError`` if ``scheme`` is not a supported weighting scheme."""
    if scheme not in SCHEMES:
        raise ValueError(f"unknown weighting scheme {scheme!r}; choose from {SCHEMES}")


def inverse_document_frequency(n_files: int) -> Column:
    """Return the unsmoothed IDF, log10(N / df). Requires a ``df`` column."""
    return F.log10(n_files / F.col("df"))


def term_weight(scheme: str, n_files: int) -> Column:
    """Compute the unnormalized term weight from the ``tf`` and ``df`` columns."""
    validate_scheme(scheme)
    frequency = 1 + F.log10("tf" if scheme == "tfidf" else "df")
    if scheme == "df_floor":
        return frequency * F.log10(F.floor(n_files / F.col("df")))
    return frequency * inverse_document_frequency(n_files)


def normalize_weight(weight: Column, norm: Column) -> Column:
    """Return ``weight / norm``, or 0 for a zero vector."""
    return F.when(norm > 0, weight / norm).otherwise(0.0)
