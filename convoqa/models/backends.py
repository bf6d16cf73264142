"""Model backends that generate replies to prompts."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, pandas_udf, row_number

from convoqa.functions.expressions import (
    double_literal,
    literal,
    string_literals,
    aliased_columns,
    record,
)
from convoqa.models.calling import NO_RETRY_POLICY, Caller, CallPolicy
from convoqa.models.prompts import JUDGE, Prompt
from convoqa.operators.relational import filter_by_key_hashes, skew_join
from convoqa.session import limit_python_batches, create_temp_view

# A worker holds several copies of each request batch, and one recording can be larger than thousands of texts.
REQUEST_BATCH_BYTES = 8 * 2**20

# Error code that distinguishes an empty-string reply from a null reply.
_EMPTY_TEXT_ERROR = "empty_text"


class Backend(ABC):
    """Base class for running prompts against DataFrame rows. A failed request yields a null reply.

    ``name`` distinguishes this backend's cached replies and calibration from those of other models.
    """

    name: str
    needs_content = True

    @abstractmethod
    def reply(self, prompt: Prompt, subject: str, content: str) -> str:
        """Return a SQL expression for the reply to ``prompt``, given expressions for a row's id and content."""

    def reply_columns(
        self, prompts: Sequence[Prompt], subject: str, content: str
    ) -> dict[str, str]:
        """Return reply expressions for prompts that are evaluated together, keyed by ``<task>_reply``."""
        return {
            prompt.reply_column: self.reply(prompt, subject, content)
            for prompt in prompts
        }

    def replies(self, prompts: Sequence[Prompt], subject: str, content: str) -> str:
        """Return a struct expression with a ``<task>_reply`` field for each prompt."""
        return record(**self.reply_columns(prompts, subject, content))

    def ask(
        self, df: DataFrame, subject: str, content: str, prompts: Sequence[Prompt]
    ) -> DataFrame:
        """Add a ``<task>_reply`` column to ``df`` for each prompt. ``subject`` is the name of the id column."""
        return df.select(
            "*", *aliased_columns(**self.reply_columns(prompts, subject, content))
        )

    def ask_explained(
        self, df: DataFrame, subject: str, content: str, prompt: Prompt
    ) -> DataFrame:
        """Like ``ask`` for one prompt, adding an ``error_code`` for null replies. An empty string is a valid reply."""
        error_code_expr = (
            f"IF({prompt.reply_column} IS NULL, 'no_reply', NULL) AS error_code"
        )
        return self.ask(df, subject, content, [prompt]).selectExpr("*", error_code_expr)

    def ask_signed(
        self, df: DataFrame, subject: str, content: str, prompt: Prompt
    ) -> DataFrame:
        """Like ``ask`` for one prompt, adding the ``model_name`` of the model that produced each reply."""
        model_name_expr = f"IF({prompt.reply_column} IS NULL, NULL, {literal(self.name)}) AS model_name"
        return self.ask(df, subject, content, [prompt]).selectExpr("*", model_name_expr)

    def about(self, subject_ids_df: DataFrame) -> "Backend":
        """Return a backend scoped to the ids in a single-column DataFrame, which may be cheaper to query."""
        return self


class RetryableBackend(Backend):
    """A backend whose requests can fail and be retried."""

    @abstractmethod
    def send(self, requests_df: DataFrame) -> DataFrame:
        """Attempt each request once and return the rows that were sent, with ``reply`` and ``error_code``.

        ``requests_df`` has one column per ``Request`` field, plus the ``attempt`` number.
        """


class NullBackend(Backend):
    """Placeholder used when no model is configured. Every reply is null."""

    name = "none"
    needs_content = False

    def reply(self, prompt: Prompt, subject: str, content: str) -> str:
        return "string(NULL)"


class Request(NamedTuple):
    subject_id: str
    task: str
    instructions: str
    content: str | bytes


Client = Callable[[Request], str | None]


class HostedBackend(RetryableBackend):
    """Calls a user-supplied model from the executors.

    ``client_factory`` runs once per Spark task and returns a client, which maps a ``Request`` to a
    reply and may raise. Each task keeps up to ``concurrency`` requests in flight, subject to the
    quota, timeout and retry settings in ``policy``. If a SQL query calls the model in several places
    within one stage, each call site gets the full quota. Spark sizes partitions by bytes rather than
    model latency, so set ``tasks`` to repartition a small input for more parallelism. A lost task's
    calls are repeated; wrap this in ``plans.inference.CachingBackend`` to avoid paying for them twice.

    The batch size for Python UDFs is a session-level setting, so this lowers the session's limit to
    ``REQUEST_BATCH_BYTES`` per in-flight request. A larger request is still delivered intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        client_factory: Callable[[], Client],
        name: str = "hosted",
        concurrency: int = 4,
        tasks: int | None = None,
        policy: CallPolicy = NO_RETRY_POLICY,
    ):
        def call_model(
            batches: Iterator[tuple[pd.DataFrame, pd.Series]],
        ) -> Iterator[pd.DataFrame]:
            caller = None
            with ThreadPoolExecutor(concurrency) as pool:
                for batch, interval in batches:
                    caller = caller or Caller(client_factory(), policy, interval.max())
                    requests = map(Request._make, batch.itertuples(index=False))
                    yield pd.DataFrame(
                        pool.map(partial(_try_request, caller), requests),
                        columns=["reply", "error_code"],
                    )

        self.name = name
        self._tasks = tasks
        self._policy = policy.on(spark)
        self._function = f"hosted_model_{uuid.uuid4().hex}"
        # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each filter on its result.
        model_udf = pandas_udf(
            call_model, "reply string, error_code string"
        ).asNondeterministic()
        spark.udf.register(self._function, model_udf)
        limit_python_batches(spark, concurrency * REQUEST_BATCH_BYTES)

    def reply(self, prompt: Prompt, subject: str, content: str) -> str:
        return self.reply_columns([prompt], subject, content)[prompt.reply_column]

    def reply_columns(
        self, prompts: Sequence[Prompt], subject: str, content: str
    ) -> dict[str, str]:
        return {
            prompt.reply_column: f"{self._answer(prompt, subject, content, len(prompts))}.reply"
            for prompt in prompts
        }

    def ask(
        self, df: DataFrame, subject: str, content: str, prompts: Sequence[Prompt]
    ) -> DataFrame:
        return super().ask(self._spread(df), subject, content, prompts)

    def ask_explained(
        self, df: DataFrame, subject: str, content: str, prompt: Prompt
    ) -> DataFrame:
        result_df = self._spread(df).selectExpr(
            "*", f"{self._answer(prompt, subject, content, 1)} AS answer"
        )
        reply_expr = f"IF(answer.error_code = '{_EMPTY_TEXT_ERROR}', '', answer.reply) AS {prompt.reply_column}"
        return result_df.selectExpr(
            *df.columns,
            reply_expr,
            f"nullif(answer.error_code, '{_EMPTY_TEXT_ERROR}') AS error_code",
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        result_expr = f"{self._call(', '.join(Request._fields), 1)} AS answer"
        return (
            self._spread(requests_df)
            .selectExpr("*", result_expr)
            .selectExpr(*requests_df.columns, "answer.*")
        )

    def _answer(
        self, prompt: Prompt, subject: str, content: str, callers_per_task: int
    ) -> str:
        return self._call(
            f"{subject}, {literal(prompt.task)}, {prompt.wording}, {content}",
            callers_per_task,
        )

    def _call(self, request: str, callers_per_task: int) -> str:
        return f"{self._function}(struct({request}), {double_literal(self._policy.interval(callers_per_task))})"

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks) if self._tasks else df


def _try_request(caller: Caller, request: Request) -> tuple[str | None, str | None]:
    """Send a request and return ``(reply, None)`` on success or ``(None, error_code)`` on failure."""
    if request.content is None:
        return None, "no_content"
    reply, error_code = caller(request)
    return (
        (reply, None)
        if reply
        else (None, error_code or (_EMPTY_TEXT_ERROR if reply == "" else "empty_reply"))
    )


class ReplayBackend(RetryableBackend):
    """Serves replies from a log with the schema of the ``model_replies`` table.

    Lookups return the latest non-empty reply for each subject and task. ``send`` instead replays the
    log one attempt at a time, including failures, and drops requests with no logged attempts left.
    """

    name = "replay"
    needs_content = False

    def __init__(self, log_df: DataFrame):
        self._log = log_df

    @classmethod
    def of_answers(cls, replies_df: DataFrame) -> "ReplayBackend":
        """Create a backend from precomputed rows of ``subject_id``, ``task`` and ``reply``."""
        default_cols = aliased_columns(
            reply_id="0L",
            model_name=literal(cls.name),
            replied_at="0L",
            error_code="string(NULL)",
        )
        return cls(replies_df.select("subject_id", "task", "reply", *default_cols))

    @classmethod
    def of_view(cls, spark: SparkSession, name: str) -> "ReplayBackend":
        """Create a backend from a catalog table or view, so that its expressions are valid in every session."""
        backend = cls(spark.table(name))
        backend._view = name
        return backend

    def by_content(self, df: DataFrame, subject: str, content: str) -> "ReplayBackend":
        """Return a backend with the log re-keyed by ``content_id``, using ``df`` to map subjects to their text."""
        content_ids_df = df.selectExpr(
            f"{subject} AS subject_id", f"{content_id(content)} AS content_id"
        ).distinct()
        return ReplayBackend(
            skew_join(self._log, content_ids_df, "subject_id").withColumn(
                "subject_id", col("content_id")
            )
        )

    def about(self, subject_ids_df: DataFrame) -> "ReplayBackend":
        return type(self)(
            filter_by_key_hashes(self._log, subject_ids_df.toDF("subject_id"))
        )

    def ask(
        self, df: DataFrame, subject: str, content: str, prompts: Sequence[Prompt]
    ) -> DataFrame:
        replies_df = self.latest_replies([self._task(prompt) for prompt in prompts])
        return skew_join(
            df,
            replies_df.toDF(subject, *(prompt.reply_column for prompt in prompts)),
            subject,
            "left",
        )

    def ask_signed(
        self, df: DataFrame, subject: str, content: str, prompt: Prompt
    ) -> DataFrame:
        task = self._task(prompt)
        agg_cols = aliased_columns(
            **{prompt.reply_column: _latest_reply_expr("reply", task)},
            model_name=_latest_reply_expr("model_name", task),
        )
        replies_df = (
            self._log.where(f"task = {literal(task)}")
            .groupBy(col("subject_id").alias(subject))
            .agg(*agg_cols)
        )
        return skew_join(df, replies_df, subject, "left")

    def latest_replies(self, tasks: Sequence[str]) -> DataFrame:
        """Return one row per subject logged for any of ``tasks``, with the latest ``<task>_reply`` for each task."""
        reply_exprs = {
            f"{task}_reply": _latest_reply_expr("reply", task) for task in tasks
        }
        return (
            self._log.where(f"task IN ({string_literals(tasks)})")
            .groupBy("subject_id")
            .agg(*aliased_columns(**reply_exprs))
        )

    def reply(self, prompt: Prompt, subject: str, content: str) -> str:
        return f"{self.replies([prompt], subject, content)}.{prompt.reply_column}"

    def replies(self, prompts: Sequence[Prompt], subject: str, content: str) -> str:
        replies_struct = record(
            **{
                prompt.reply_column: _latest_reply_expr("reply", self._task(prompt))
                for prompt in prompts
            }
        )
        predicate = f"logged.task IN ({string_literals(map(self._task, prompts))}) AND logged.subject_id = {subject}"
        return (
            f"(SELECT {replies_struct} FROM {self._view} AS logged WHERE {predicate})"
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        # Numbering a request's attempts needs them in one partition, so the window reuses the sort-merge join's shuffle.
        attempts_df = requests_df.join(
            self._log.drop("model_name").hint("merge"), ["subject_id", "task"]
        ).distinct()
        attempt_number = row_number().over(
            Window.partitionBy(*requests_df.columns).orderBy("replied_at", "reply_id")
        )
        return (
            attempts_df.withColumn("turn", attempt_number)
            .where("turn = attempt")
            .select(*requests_df.columns, "reply", "error_code")
        )

    def _task(self, prompt: Prompt) -> str:
        return prompt.task

    @cached_property
    def _view(self) -> str:
        return create_temp_view(self._log)


class TrialReplay(ReplayBackend):
    """Serves replies from a log keyed by both task and prompt version."""

    name = "replayed trials"

    @classmethod
    def of_judge(cls, trials_df: DataFrame) -> "TrialReplay":
        """Create a backend that replays the judge's replies from the ``judge_trials`` table."""
        log_cols = aliased_columns(
            reply_id="trial_id",
            subject_id="interaction_id",
            model_name=literal(cls.name),
        )
        return cls(
            trials_df.select(
                "*",
                *log_cols,
                *aliased_columns(task=f"concat('{JUDGE.task}_', prompt_version)"),
            )
        )

    def _task(self, prompt: Prompt) -> str:
        return f"{prompt.task}_{prompt.version}"


def content_id(text: str) -> str:
    """Return a SQL expression for a content hash, used as the subject id of a text that has no id of its own."""
    return f"sha2({text}, 256)"


def _latest_reply_expr(column: str, task: str) -> str:
    return f"max_by({column}, IF(task = {literal(task)} AND reply != '', struct(replied_at, reply_id), NULL))"
