"""Terms of UTF-8 texts: runs of ASCII letters and of all characters beyond ASCII, A-Z lower-cased."""

from __future__ import annotations

# Lower-cases A-Z and turns every other ASCII character that is no letter into a blank.
_AS_TERMS = bytes(code | 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 32
                  for code in range(256))


def blanked(text: bytes | None) -> bytes:
    """The text with one blank for every character outside a term; empty for null."""
    return (text or b"").translate(_AS_TERMS)


def terms(text: bytes | None) -> list[bytes]:
    """The text's terms in order, with repeats."""
    return blanked(text).split()
