"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this subpackage. Every operator treats null text as an empty string, reads only the
columns it specifies, and returns an empty result for empty input.
"""
