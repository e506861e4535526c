"""Read lines from a text file at any byte offset, in any encoding. Runs on the executors.

Decoding can only start safely at a line boundary: in Shift-JIS the second byte of a character may look like a pipe,
and in UTF-16 either byte may look like a line feed. A complete, aligned line terminator never occurs inside another
character, so the reader searches for one of those.
"""

import codecs
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from heedwise.errors import InputError
from heedwise.sources import stores

BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHAR = "\ufffd"
CHUNK_BYTES = 1 << 20
MAX_BYTES_PER_CHAR = 4

COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
_HADOOP_COMPRESSED_SUFFIXES = (".deflate", ".lz4", ".snappy")


class TextFile:
    """Line reader for a text file with LF, CR or CRLF line endings.

    Undecodable bytes are replaced with U+FFFD, and ``is_garbled`` is set once any have been read.
    """

    def __init__(self, uri: str, encoding: str) -> None:
        if uri.endswith(_HADOOP_COMPRESSED_SUFFIXES):
            raise InputError(
                f"{uri} can be read only line by line; set dialect.multiline to false"
            )
        self.is_garbled = False
        self._store, self._path = stores.resolve_filesystem(uri)
        self._codec = codecs.lookup(encoding).name.removesuffix("-sig")
        if self._codec in ("utf-16", "utf-32"):
            with self._open(0) as stream:
                is_big_endian = stream.read(MAX_BYTES_PER_CHAR).startswith(
                    BYTE_ORDER_MARK.encode(f"{self._codec}-be")
                )
            self._codec += "-be" if is_big_endian else "-le"

    def line_start(self, offset: int) -> int:
        """Return the byte offset of the first line starting at or after ``offset``, which must be code-unit aligned."""
        if not offset:
            return 0
        newlines = [re.escape(char.encode(self._codec)) for char in "\r\n"]
        unit_size = len("\n".encode(self._codec))
        read_size = 4096
        rest_of_line = re.compile(
            b"(?s)(?:(?!%b|%b).{1,%d})*+(?:%b)?(?:%b)?"
            % (*newlines, unit_size, *newlines)
        )
        while True:
            with self._open(offset - unit_size) as stream:
                length = rest_of_line.match(stream.read(read_size)).end()
            if length < read_size:
                return offset - unit_size + length
            read_size *= 4

    def lines(self, start: int = 0, end: int = sys.maxsize) -> Iterator[pa.Array]:
        """Yield chunks of lines between two line-aligned byte offsets, preserving line endings."""
        decoder = codecs.getincrementaldecoder(self._codec)()
        partial_line = b""
        data = None
        with self._open(start) as stream:
            while data != b"":
                data = stream.read(min(CHUNK_BYTES, end - start))
                decoded = self._decode(decoder, data)
                text = partial_line + decoded.removeprefix(
                    "" if start else BYTE_ORDER_MARK
                ).encode(errors="replace")
                byte_values = np.frombuffer(text, np.uint8)
                is_line_end = byte_values == ord("\n")
                is_line_end[:-1] |= (byte_values[:-1] == ord("\r")) & ~is_line_end[1:]
                is_line_end[-1:] |= not data
                offsets = np.append(0, np.flatnonzero(is_line_end) + 1)
                start, partial_line = start + len(data), text[offsets[-1] :]
                if len(offsets) > 1:
                    yield pa.LargeStringArray.from_buffers(
                        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text)
                    )

    def _decode(self, decoder: codecs.IncrementalDecoder, data: bytes) -> str:
        """Decode strictly until the first error, so a literal U+FFFD in the file is not flagged as corruption."""
        saved_state = decoder.getstate()
        try:
            return decoder.decode(data, final=not data)
        except UnicodeDecodeError:
            self.is_garbled, decoder.errors = True, "replace"
            decoder.setstate(saved_state)
            return decoder.decode(data, final=not data)

    def _open(self, offset: int) -> pa.NativeFile:
        """Open the file at ``offset``. Compressed files are decompressed on the fly, so they only support offset 0."""
        if not offset:
            return self._store.open_input_stream(self._path)
        file = self._store.open_input_file(self._path)
        file.seek(offset)
        return file
