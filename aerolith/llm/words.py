"""Words of a text as the text comparisons and the classifier see them."""

from __future__ import annotations

#: ASCII punctuation and control characters count as white space.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()
