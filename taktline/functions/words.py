"""Normalization, tokenization and fuzzy word matching for user-entered text. Arguments are SQL expressions."""

# Two words match if they share a prefix and their edit distance is at most this many tenths of the longer length.
PREFIX_LENGTH = 2
MAX_EDIT_TENTHS = 3


def normalize_text(text: str) -> str:
    """Lowercase and trim text, preserving accents and inner spaces."""
    return f"lower(trim({text}))"


def tokenize_words(text: str) -> str:
    """Extract runs of Unicode letters and digits as lowercase tokens, preserving their order."""
    return rf"transform(regexp_extract_all({text}, r'[\p{{L}}\p{{Nd}}]+', 0), run -> lower(run))"


def prefix(word: str) -> str:
    return f"left({word}, {PREFIX_LENGTH})"


def max_edit_distance(longer_length: str) -> str:
    return f"int({MAX_EDIT_TENTHS} * ({longer_length}) div 10)"


def match_distance(left: str, right: str) -> str:
    """Return the Levenshtein distance between two words if they are a fuzzy match, otherwise null."""
    threshold = max_edit_distance(f"greatest(length({left}), length({right}))")
    is_match = f"{prefix(left)} = {prefix(right)} AND levenshtein({left}, {right}, {threshold}) >= 0"
    return f"if({is_match}, levenshtein({left}, {right}), NULL)"
