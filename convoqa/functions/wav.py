"""SQL expression builders for binary audio: WAV header duration and base64 encoding."""

from convoqa.functions.expressions import let, record

HEADER_BYTES = 4096
_FIRST_CHUNK_OFFSET = 12
_CHUNK_HEADER_BYTES = 8
_PCM_FORMAT = 1


def encode_base64(content: str) -> str:
    """Encode ``content`` as standard base64, without the line breaks that Spark inserts."""
    return f"replace(base64({content}), '\\r\\n', '')"


def duration_seconds(content: str) -> str:
    """Read the PCM audio duration in whole seconds from the first 4,096 bytes; null for any other content.

    The header is a sequence of chunks, each with a tag, a size and a body. The chunks are scanned up
    to the ``data`` chunk, recording the offset of the ``fmt`` chunk.
    """
    initial_state = record(
        chunk=f"{_FIRST_CHUNK_OFFSET}L", format="cast(NULL AS bigint)", done="false"
    )
    done_state = record(chunk="walk.chunk", format="walk.format", done="true")
    next_chunk_state = record(
        chunk=f"walk.chunk + {_CHUNK_HEADER_BYTES} + ({_chunk_body_size('walk.chunk')} + 1) DIV 2 * 2",
        format=f"IF({_has_tag('walk.chunk', 'fmt ')}, walk.chunk, walk.format)",
        done="false",
    )
    next_state = f"""CASE WHEN walk.done THEN walk
        WHEN walk.chunk + {_CHUNK_HEADER_BYTES} > length(header) OR {_has_tag("walk.chunk", "data")} THEN {done_state}
        ELSE {next_chunk_state} END"""
    seconds = f"""aggregate(sequence(0, length(header) DIV {_CHUNK_HEADER_BYTES}), {initial_state},
        (walk, turn) -> {next_state}, walk -> {_header_duration_seconds("walk.format", "walk.chunk")})"""
    return let(
        "header",
        f"substring({content}, 1, {HEADER_BYTES})",
        f"CASE WHEN {_has_tag('0', 'RIFF')} AND {_has_tag('8', 'WAVE')} THEN {seconds} END",
    )


def _header_duration_seconds(format_offset: str, data_offset: str) -> str:
    body_offset = f"{format_offset} + {_CHUNK_HEADER_BYTES}"
    audio_format = _read_uint_le(body_offset, 2)
    channels = _read_uint_le(f"{body_offset} + 2", 2)
    sample_rate = _read_uint_le(f"{body_offset} + 4", 4)
    bits_per_sample = _read_uint_le(f"{body_offset} + 14", 2)
    bytes_per_second = f"{channels} * (({bits_per_sample} + 7) DIV 8) * {sample_rate}"
    return f"""CASE WHEN {data_offset} + {_CHUNK_HEADER_BYTES} <= length(header)
            AND {_chunk_body_size(format_offset)} >= 16 AND {audio_format} = {_PCM_FORMAT}
        THEN try_cast({_chunk_body_size(data_offset)} DIV nullif({bytes_per_second}, 0) AS int) END"""


def _has_tag(offset: str, tag: str) -> str:
    return f"substring(header, {offset} + 1, 4) = cast('{tag}' AS binary)"


def _chunk_body_size(chunk_offset: str) -> str:
    return _read_uint_le(f"{chunk_offset} + 4", 4)


def _read_uint_le(offset: str, num_bytes: int) -> str:
    """Read an unsigned little-endian integer of ``num_bytes`` bytes at ``offset``."""
    big_endian_bytes = ", ".join(
        f"substring(header, {offset} + {position}, 1)"
        for position in range(num_bytes, 0, -1)
    )
    return f"cast(conv(hex(concat({big_endian_bytes})), 16, 10) AS bigint)"
