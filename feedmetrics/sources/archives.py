"""Decode a delivered file to text, decompressing it if needed. This code runs on the executors.

Spark's built-in readers cannot decompress a column, and they emit an archive's first lines before
detecting corruption at its end.
"""

import bz2
import codecs
import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import chain

from feedmetrics.sources.text import BYTE_ORDER_MARK

BLOCK_BYTES = 2**16


def detect_corruption(path: str, content: bytes) -> str | None:
    """Fully decompress an archive and return an error message if it is corrupt, otherwise None."""
    try:
        for _ in _iter_chunks(path, content):
            pass
    except (OSError, EOFError, zlib.error) as error:
        return f"damaged archive: {error}"
    return None


def iter_text_blocks(path: str, content: bytes) -> Iterator[str]:
    """Yield an uncorrupted file's text in blocks of one or more lines joined by line feeds.

    Decodes as UTF-8, replacing invalid bytes with U+FFFD and stripping a leading byte order mark.
    Lines end with LF, CRLF or CR; the final line terminator is optional.
    """
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")("replace"), True
    )
    line_buffer, bom = [], BYTE_ORDER_MARK
    for chunk in chain(filter(None, _iter_chunks(path, content)), [b""]):
        if text := decoder.decode(chunk, final=not chunk):
            complete_lines, newline, remainder = text.removeprefix(bom).rpartition("\n")
            if newline:
                yield "".join([*line_buffer, complete_lines])
                line_buffer = []
            line_buffer.append(remainder)
            bom = ""
    if any(line_buffer):
        yield "".join(line_buffer)


def _iter_chunks(path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if path.endswith((".gz", ".bz2")) and not content:
        raise EOFError("the file is empty")
    if path.endswith(".bz2"):
        return _iter_bzip2_chunks(stream)
    source = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
    return iter(lambda: source.read(BLOCK_BYTES), b"")


def _iter_bzip2_chunks(stream: io.BytesIO) -> Iterator[bytes]:
    """Decompress all members. `bz2.open` would ignore a corrupt later member as trailing data."""
    compressed = stream.read(BLOCK_BYTES)
    while compressed:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if decompressor.needs_input and not (
                compressed := compressed or stream.read(BLOCK_BYTES)
            ):
                raise EOFError("the file ends within a member")
            yield decompressor.decompress(compressed, BLOCK_BYTES)
            compressed = b""
        compressed = decompressor.unused_data or stream.read(BLOCK_BYTES)
