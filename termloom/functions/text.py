"""Column expressions for tokenizing text and deriving document ids from file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
_WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Tokens are delimited by whitespace, commas and periods. A comma or period between two digits
# is part of the token.
_TOKEN = rf"(?:[a-z]++|\p{{Nd}}[,.](?=\p{{Nd}})|[^{_WHITE_SPACE},.])++"

# Fast path: most tokens are a lowercase word followed by a space. Consuming both at once gives the same tokens.
_NEXT_TOKEN = f"([a-z]++(?= )|{_TOKEN}) ?"


def tokens_of(text: Column | str) -> Column:
    """Split text into non-empty, unnormalized tokens: ``"U.S. 1,000.50"`` gives U, S and 1,000.50."""
    return F.regexp_extract_all(text, F.lit(_NEXT_TOKEN), 1)


def extract_passage(text: Column | str, start_index: Column, n_tokens: int) -> Column:
    """Extract a verbatim passage of up to ``n_tokens`` tokens, starting at the zero-based token ``start_index``."""
    delimiter = f"[{_WHITE_SPACE},.]"
    delimited_tokens = F.regexp_extract_all(text, F.lit(f"{_TOKEN}{delimiter}*+"), 0)
    return F.regexp_replace(
        F.array_join(F.slice(delimited_tokens, start_index + 1, n_tokens), ""),
        rf"(?<!{delimiter}){delimiter}++\z",
        "",
    )


def letters_and_digits(token: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a token: ``e-mail`` gives email."""
    # Most tokens are already clean, and checking is cheaper than copying them.
    is_clean = F.regexp_like(token, F.lit(r"^[A-Za-z0-9]*+\z"))
    token_column = F.col(token) if isinstance(token, str) else token
    return F.when(is_clean, token_column).otherwise(
        F.regexp_replace(token, "[^A-Za-z0-9]+", "")
    )


def document_id(file_path: Column | str) -> Column:
    """Return the file's basename. Files with the same name form one document, regardless of directory."""
    return F.substring_index(file_path, "/", -1)
