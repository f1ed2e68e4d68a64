"""Text preprocessing for language model training: filtering, deduplication, mixing, search and tokenization.

All operators handle edge cases the same way. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
Texts are never truncated. An empty table gives an empty result. An operator reads only the columns it names, so extra
columns never collide with its own. Each module documents how it handles ties, duplicate rows and other nulls.
"""
