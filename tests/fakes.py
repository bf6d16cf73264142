"""Test doubles for hosted models."""

import json
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from convoqa.models.backends import Backend, HostedBackend


class ScriptedModel(Backend):
    """A fake model that answers each task with a SQL expression, where ``{content}`` is a placeholder for the input."""

    name = "scripted"

    def __init__(self, **answers: str):
        self._answers = answers

    def reply(self, prompt, subject, content):
        return self._answers[prompt.task].replace("{content}", content)


def make_fixed_reply_backend(
    spark: SparkSession,
    answers: Mapping[str, str],
    log_path: Path | None = None,
    failures: Mapping[str, int] | None = None,
) -> HostedBackend:
    """Create a backend that returns one fixed answer per task and logs each request to ``log_path``.

    ``failures`` maps a subject id to the number of initial requests per task that time out. It
    requires ``log_path``.
    """

    def client(request):
        if log_path:
            entry = json.dumps([request.subject_id, request.task])
            with log_path.open("a") as log_file:
                log_file.write(entry + "\n")
            if failures and log_path.read_text().count(entry) <= failures.get(
                request.subject_id, 0
            ):
                raise TimeoutError
        return answers.get(request.task)

    return HostedBackend(spark, lambda: client)


def make_echo_backend(spark: SparkSession) -> HostedBackend:
    """Create a backend that echoes the request content, decoding bytes as text."""

    def client(request):
        return (
            request.content
            if isinstance(request.content, str)
            else request.content.decode()
        )

    return HostedBackend(spark, lambda: client, tasks=2)


def connect_to_speech():
    """Return a fake speech-to-text client that gives the same transcript for every recording."""
    return lambda request: "I would like a refund of this invoice."


def read_logged_requests(log_path: Path) -> list[tuple[str, str]]:
    """Return the sorted ``(subject_id, task)`` pairs of all logged requests."""
    return sorted(
        tuple(json.loads(entry)) for entry in log_path.read_text().splitlines()
    )
