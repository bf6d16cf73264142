"""A fake speech-to-text model for recordings that encode their text in the signs of their samples.

It does not recognise real speech. It allows end-to-end testing of the audio pipeline without a model.
"""

import struct

import numpy as np

from convoqa.functions.wav import HEADER_BYTES
from convoqa.models.backends import Client
from convoqa.models.calling import ModelError


def connect() -> Client:
    """Return a client for ``HostedBackend`` that reads only the audio content of each request."""
    return lambda request: decode(request.content)


def decode(audio: bytes) -> str:
    """Decode UTF-8 text at one bit per frame, MSB first, with positive samples as 1. Zero bytes are dropped as silence."""
    samples = _read_first_channel(audio)
    text_bytes = np.packbits(samples[: len(samples) // 8 * 8] > 0)
    try:
        return text_bytes[text_bytes > 0].tobytes().decode()
    except UnicodeDecodeError:
        raise ModelError("bad_text") from None


def _read_first_channel(audio: bytes) -> np.ndarray:
    """Return the first channel's samples from a complete 16-bit PCM WAV file."""
    offset, channels = 12, 0
    while audio[:4] + audio[8:12] == b"RIFFWAVE" and offset + 8 <= min(
        len(audio), HEADER_BYTES
    ):
        chunk_id, chunk_size = struct.unpack_from("<4sI", audio, offset)
        offset += 8
        if offset + chunk_size > len(audio) or (chunk_id == b"data" and not channels):
            break
        if chunk_id == b"data":
            return np.frombuffer(
                audio, "<i2", chunk_size // (2 * channels) * channels, offset
            )[::channels]
        if chunk_id == b"fmt " and chunk_size >= 16:
            encoding, declared_channels, sample_rate, bit_depth = struct.unpack_from(
                "<HHI6xH", audio, offset
            )
            channels = (
                declared_channels
                if (encoding, bit_depth) == (1, 16) and sample_rate
                else 0
            )
        offset += chunk_size + chunk_size % 2
    raise ModelError("bad_audio")
