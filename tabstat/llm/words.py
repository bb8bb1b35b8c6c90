"""Words of single texts as bytes, in pieces, so that a very long text needs little memory."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20

# Byte tables for `bytes.translate`: what parts words becomes a space.
WHITE_SPACE = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))
NOT_ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_lists(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time; a null has none."""
    data = (text or "").encode(errors="surrogatepass").translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
