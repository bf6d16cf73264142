"""Tests for transcription and for reading audio without shuffling or broadcasting it. All recordings are synthetic."""

import base64
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from convoqa import sql_functions
from convoqa.models import sign_speech
from convoqa.models.backends import HostedBackend, NullBackend
from convoqa.models.rubric import Rubric
from convoqa.queries import audio
from convoqa.sources.audio_files import read_audio_table
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import RECORDINGS, COMPLETE_RECORDINGS
from tests.building import (
    make_arrow_table,
    chunk,
    make_recording,
    values,
    wav,
    write_data_folder,
)


def make_speech_wav(text: bytes, channels=1, leftover=0, **header) -> bytes:
    first_channel = (
        np.append(np.unpackbits(np.frombuffer(text, np.uint8)), [1] * leftover) * 300
    )
    samples = (
        np.column_stack([first_channel, *[300 - first_channel] * (channels - 1)])
        .astype("<i2")
        .tobytes()
    )
    return wav(len(samples), channels=channels, **header) + samples


def test_each_file_returns_transcription_or_error_code(spark, tmp_path):
    files = {
        "plain.wav": (make_speech_wav(" Héllo\n".encode()), " Héllo\n", None),
        "stereo.WAV": (make_speech_wav(b"a\0\0b", 2, leftover=7), "ab", None),
        "tagged.wav": (
            make_speech_wav(b"ab", extra=chunk(b"LIST", b"odd"))
            + chunk(b"note", b"zz" * 20),
            "ab",
            None,
        ),
        "long.wav": (make_speech_wav(b"\0" * 100_000 + b"end"), "end", None),
        "silent.wav": (make_speech_wav(b"\0\0"), "", None),
        "static.wav": (make_speech_wav(b"a\xff"), None, "bad_text"),
        "cut.wav": (make_speech_wav(b"abc")[:-1], None, "bad_audio"),
        "eight_bits.wav": (make_speech_wav(b"abc", bits=8), None, "bad_audio"),
        "compressed.wav": (make_speech_wav(b"abc", encoding=3), None, "bad_audio"),
        "buried.wav": (
            make_speech_wav(b"abc", extra=chunk(b"JUNK", bytes(4096))),
            None,
            "bad_audio",
        ),
        "empty.wav": (b"", None, "bad_audio"),
    }
    rows = [make_recording(name, content) for name, (content, *_) in files.items()] + [
        make_recording("copy.mp3", make_speech_wav(b"a"))
    ]
    data_dir = write_data_folder(tmp_path, {COMPLETE_RECORDINGS: rows})
    expected = sorted(
        (f"file:/audio/{name}", *result) for name, (_, *result) in files.items()
    )
    assert values(audio.transcribe_audio(spark, data_dir)) == expected
    no_reply_df = audio.transcribe_audio(spark, data_dir, NullBackend())
    assert set(values(no_reply_df, "transcription", "error_code")) == {
        (None, "no_reply")
    }


def test_most_sample_recordings_are_transcribed(spark, sample_dir):
    rows = audio.transcribe_audio(spark, sample_dir).collect()
    assert all((row.transcription is None) != (row.error_code is None) for row in rows)
    assert np.mean([bool(row.transcription) for row in rows]) > 0.8


@pytest.mark.parametrize(
    "is_located", [True, False], ids=["stored table", "any DataFrame"]
)
def test_sql_audio_lookup_avoids_nested_loop_join_and_broadcast(
    spark, as_if_large, tmp_path, capsys, is_located
):
    contents = {f"{i}.wav": make_speech_wav(b"%d" % i) for i in range(12)}
    arrow_table = make_arrow_table(
        RECORDINGS, [make_recording(*item) for item in contents.items()]
    )
    pq.write_table(arrow_table, tmp_path / "recordings.parquet", row_group_size=5)
    data_folder = DataFolder(spark, str(tmp_path))
    speech_backend = HostedBackend(spark, sign_speech.connect)
    recordings_df = (
        read_audio_table(data_folder) if is_located else data_folder.read(RECORDINGS)
    )
    sql_functions.register(
        spark,
        sql_functions.build_audio_functions(
            recordings_df, speech_backend, NullBackend(), Rubric(())
        ),
    )

    paths_df = spark.range(13).selectExpr("concat('/audio/', id, '.wav') AS wanted")
    result_df = paths_df.selectExpr(
        "wanted", "read_audio_base64(wanted)", "transcribe_audio(wanted)"
    )
    expected = sorted(
        (f"/audio/{name}", base64.b64encode(content).decode(), name[:-4])
        for name, content in contents.items()
    )
    assert values(result_df) == sorted([*expected, ("/audio/12.wav", None, None)])
    assert (
        values(
            spark.sql(
                "FROM read_all_audio_base64() JOIN transcribe_all_audio() USING (file_path)"
            )
        )
        == expected
    )

    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Broadcast" not in plan
    assert (
        bool(re.search(r"\) Exchange\nInput .*(file_content|max#)", plan)) or is_located
    )
    assert not is_located or "file_content" not in plan
