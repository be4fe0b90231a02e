"""Read and write archives of records compressed individually with a shared Zstandard dictionary.

The format follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame containing
the dictionary, then one frame per record. This allows random access by offset while still
exploiting redundancy across records.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard data frame.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
DATA_FRAME_MAGIC = 0xFD2FB528

TRAINING_BYTES = 2 << 20
DICTIONARY_BYTES = 110 << 10

_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_READ_BYTES = 16 << 10
_TRAINING_PIECE_BYTES = 64 << 10
_MIN_TRAINING_PIECES = 16
_TRAINING_BYTES_PER_DICTIONARY_BYTE = 20
_MIN_DICTIONARY_BYTES = 1 << 10


def write_archive(
    sink: BinaryIO, records: Iterator[bytes], max_bytes: int, level: int
) -> int:
    """Write `records` until the file reaches `max_bytes` and return the number written.

    `records` must be non-empty, and at least one is always written. The dictionary is trained on
    the first `TRAINING_BYTES` of this file's records.
    """
    buffered, buffered_bytes = [], 0
    for record in records:
        buffered.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= min(TRAINING_BYTES, max_bytes):
            break
    dictionary = _train_dictionary(buffered, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    sink.write(
        struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )

    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for n_records, record in enumerate(chain(buffered, records), 1):
        sink.write(compressor.compress(record))
        if n_records >= len(buffered) and sink.tell() >= max_bytes:
            break
    return n_records


def read_archive(
    source: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record, starting at `offset` if given.

    Raises `zstandard.ZstdError` if a record is corrupt or truncated.
    """
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(source))
    if offset is not None:
        source.seek(offset)
    pending = source.read(_READ_BYTES)
    while pending:
        start = source.tell() - len(pending)
        frame = decompressor.decompressobj()
        parts = [frame.decompress(pending)]
        while not frame.eof:
            if not (pending := source.read(_READ_BYTES)):
                raise zstandard.ZstdError(f"the record at byte {start} is cut off")
            parts.append(frame.decompress(pending))
        yield start, b"".join(parts)
        pending = frame.unused_data or source.read(_READ_BYTES)


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on `records`, repeating them if the trainer needs more samples."""
    samples = [record[:_TRAINING_PIECE_BYTES] for record in records]
    dict_size = sum(map(len, samples)) // _TRAINING_BYTES_PER_DICTIONARY_BYTE
    dict_size = min(max(dict_size, _MIN_DICTIONARY_BYTES), DICTIONARY_BYTES)
    samples *= -(-_MIN_TRAINING_PIECES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _read_dictionary(source: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    header = source.read(_FRAME_HEADER_BYTES).ljust(_FRAME_HEADER_BYTES)
    magic, size = struct.unpack(_FRAME_HEADER, header)
    if magic != DICTIONARY_FRAME_MAGIC:
        source.seek(0)
        return None
    content = source.read(size)
    if content.startswith(DATA_FRAME_MAGIC.to_bytes(4, "little")):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)
