"""Measure the compressed size of text using a Zstandard dictionary."""

import zstandard

# The lowest level that looks for the longest match in a dictionary rather than the first.
COMPRESSION_LEVEL = 5

# Incompressible frames are stored raw regardless of the dictionary. Padding makes every frame compressible.
_PADDING = bytes(32)


class DictionaryCompressor:
    """A compressor that uses a single trained or raw-content dictionary.

    Text is compressed in independent frames of `frame_bytes`. In a single frame, a long text would
    mostly back-reference itself, so its compressed size would not reflect the dictionary.
    """

    def __init__(self, dictionary: bytes, frame_bytes: int):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=frame_bytes,
            dict_size=len(dictionary),
            write_dict_id=False,
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        zstd_dict.precompute_compress(compression_params=parameters)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        )
        self._frame_bytes = frame_bytes

    def size(self, text: bytes) -> int:
        frame_bytes = self._frame_bytes
        compress = self._compressor.compress
        return sum(
            len(compress(text[offset : offset + frame_bytes] + _PADDING))
            for offset in range(0, len(text), frame_bytes)
        )
