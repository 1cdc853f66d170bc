"""Word tokenization for operators that ignore case and punctuation."""

_WORD_BYTES = bytes(
    ord(" ") if byte < 128 and not chr(byte).isalnum() else byte for byte in range(256)
).lower()


def split_words(text: str) -> list[bytes]:
    """Split text into UTF-8 tokens of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return text.encode().translate(_WORD_BYTES).split()
