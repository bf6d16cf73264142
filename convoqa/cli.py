"""Command-line interface. Run ``python -m convoqa --help`` for usage."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from convoqa import queries, sql_functions
from convoqa.models.backends import Backend, HostedBackend, ReplayBackend
from convoqa.models.calling import CallPolicy
from convoqa.models.defaults import default_cues, default_rubrics
from convoqa.models.embedding import Embedder, hashed_embedding, hosted_embedder
from convoqa.models.offline import CueBackend
from convoqa.models.rubric import Rubric
from convoqa.operators.agreement import apply_calibrated_scores
from convoqa.operators.call_cues import line_adherence
from convoqa.operators.vector_index import RECALL
from convoqa.plans import (
    audio_flow,
    audit,
    dashboards,
    golden_set,
    indexing,
    judge_tuning,
    publishing,
    settling,
    text_learning,
    transcript_flow,
)
from convoqa.plans.inference import CachingBackend
from convoqa.session import build_session
from convoqa.sources.audio_files import (
    audio_folder_query,
    read_audio_folder,
    stream_audio_folder,
)
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CUES,
    GOLD,
    INTERACTIONS,
    JUDGED_CALLS,
    LINES,
    RECORDINGS,
    REPLY_LOG,
    REQUESTS,
    REVIEW_AUDIT_TRAIL,
    RUBRIC,
    SCORECARD,
    SILVER,
    SUMMARY_PHRASES,
    TOPICS,
)
from convoqa.streaming import calls, monitoring, sessions
from convoqa.streaming.closing import DEFAULT_CLOSING_POLICY, Closing
from convoqa.streaming.live_flow import LiveTranscriptFlow
from convoqa.streaming.reconciling import ExportReconciler
from convoqa.streaming.recordings import process_recordings_to_gold, ingest_recordings

_BACKEND_HELP = "'replay' for the reply log, 'cues' for cue phrases, or module:function that connects to a model"

# Source table for each streaming job.
_STREAM_SOURCES = {
    "recordings": RECORDINGS,
    "audio": RECORDINGS,
    "stitch": LINES,
    "sessions": LINES,
    "gaps": LINES,
    "score": INTERACTIONS,
    "monitor": REPLY_LOG,
    "agreement": REPLY_LOG,
    "compliance": GOLD,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = options.run(
        DataFolder(build_session(options.master), options.data), options
    )
    result_df.show(options.show, truncate=60)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``convoqa.queries`` functions that take a session and a data folder, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _write_defaults(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    for table, df in (
        (RUBRIC, default_rubrics(source.spark)),
        (CUES, default_cues(source.spark)),
    ):
        df.coalesce(1).write.parquet(source.path(table), mode="ignore")
    return source.read(RUBRIC)


def _run_query(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    result_df = get_builtin_queries()[options.name](source.spark, source.location)
    if not options.save:
        return result_df
    result_df.write.parquet(options.save)
    return source.spark.read.parquet(options.save)


def _run_transcripts(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    scorer, judge = (
        _create_backend(spec, source, options)
        for spec in (options.scorer, options.judge)
    )
    annotator = options.annotator and _create_backend(
        options.annotator, source, options
    )
    validator = None if options.skip_validation else judge
    return transcript_flow.run_transcript_flow(
        source, namespace, scorer, judge, annotator, validator
    )


def _run_live(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    rubric = Rubric.load(source.read(RUBRIC), "transcript")
    closing_policy = Closing(options.silence, options.delay)
    scorer, judge = (
        _create_backend(spec, source, options)
        for spec in (options.scorer, options.judge)
    )
    flow = LiveTranscriptFlow(
        _get_output_namespace(source, options),
        rubric,
        source.read(CUES),
        scorer,
        judge,
        closing_policy,
    )
    if options.compact:
        flow.compact()
    if options.retry_unanswered:
        flow.retry_unanswered()
    streams = [
        source.stream(table, options.files_per_batch) for table in (LINES, INTERACTIONS)
    ]
    if not options.every:
        return flow.run(*streams)
    flow.start(*streams, options.every).awaitTermination()
    return flow.scorecard()


def _run_learning(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    """Train the selected model and return a preview of its output."""
    namespace = _get_output_namespace(source, options)
    if options.what == "topics":
        text_learning.train_topic_model(namespace, namespace.read(SILVER))
        return namespace.read(TOPICS).orderBy("files", ascending=False)
    lines_df = source.read(LINES)
    cues_df = source.read(CUES)
    if options.what == "names":
        masked_df = text_learning.train_name_tagger(namespace, lines_df, cues_df).mask(
            lines_df, "transcribed_text"
        )
        return masked_df.filter("size(masked_words) > 0").select("masked_text")
    return line_adherence(
        lines_df,
        cues_df,
        text_learning.train_word_vectors(namespace, lines_df).similarity,
    ).filter("is_greeting")


def _run_indexing(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    embedder = _create_embedder(options)
    sync_actions_df = indexing.sync_index(namespace, namespace.read(GOLD), embedder)
    if options.rebuild or indexing.load_vector_index(namespace) is None:
        sample_requests_df = (
            source.read(REQUESTS).filter("kind = 'search'")
            if source.has(REQUESTS)
            else None
        )
        indexing.build_vector_index(namespace, sample_requests_df, embedder)
    return sync_actions_df.groupBy("sync_action").count()


def _run_search(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    request = (
        1,
        "search",
        options.text,
        options.queue,
        options.sentiment,
        options.flagged,
    )
    requests_df = source.spark.createDataFrame([request], REQUESTS.schema)
    hits_df = indexing.search_stored_index(
        _get_output_namespace(source, options),
        requests_df,
        _create_embedder(options),
        options.show,
        options.recall,
    )
    return hits_df.orderBy("hit_rank").drop("request_id")


def _run_publishing(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    cues_df = source.read(CUES)
    rubric = Rubric.load(source.read(RUBRIC), "audio")
    sql_functions.publish(
        namespace, sql_functions.build_text_functions(cues_df, rubric)
    )
    if source.has(SUMMARY_PHRASES):
        sql_functions.publish(
            namespace,
            [sql_functions.build_claim_check_function(source.read(SUMMARY_PHRASES))],
        )
    if options.wav_folder or source.has(RECORDINGS):
        audio_query = (
            audio_folder_query(source.spark, options.wav_folder)
            if options.wav_folder
            else source.query(RECORDINGS)
        )
        publishing.publish_audio_functions(
            namespace, audio_query, CueBackend(cues_df, source.read(RUBRIC)), rubric
        )
    return publishing.list_published_functions(namespace)


def _read_recordings(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    return (
        read_audio_folder(source.spark, options.wav_folder)
        if options.wav_folder
        else source.read(RECORDINGS)
    )


def _run_audio(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    speech_backend, model_backend = (
        _create_backend(spec, source, options)
        for spec in (options.speech, options.model)
    )
    recordings_df = _read_recordings(source, options)
    audio_flow.set_up(
        namespace, source.read(RUBRIC), recordings_df, speech_backend, model_backend
    )
    summary_df = audio_flow.run_audio_flow(
        namespace,
        recordings_df,
        speech_backend,
        model_backend,
        _create_embedder(options),
        options.limit,
        options.give_up_after,
    )
    dashboards.publish_audio_dashboard(namespace, namespace.read(GOLD))
    return summary_df


def _run_audit(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    return audit.run_audit(namespace if options.stored else source, namespace)


def _run_reviews(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    golden_set_df = golden_set.merge_corrections(
        namespace, options.upload, delivery=options.upload
    )
    judged_df = namespace.find(JUDGED_CALLS)
    if judged_df is not None:
        settling.settle_reviews(
            namespace,
            apply_calibrated_scores(judged_df),
            namespace.read(REVIEW_AUDIT_TRAIL),
        )
    return golden_set_df


def _run_tuning(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    reviews_df = namespace.read(REVIEW_AUDIT_TRAIL)
    judge = _create_backend(options.judge, source, options)
    judge_tuning.store_calibration(namespace, namespace.read(JUDGED_CALLS), reviews_df)
    schedule = judge_tuning.monthly_schedule(reviews_df)
    return judge_tuning.revise_judge_prompt(
        namespace, namespace.read(SCORECARD), reviews_df, judge, schedule
    )


def _run_stream(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    namespace = _get_output_namespace(source, options)
    if options.wav_folder and _STREAM_SOURCES[options.job] == RECORDINGS:
        stream_df = stream_audio_folder(source.spark, options.wav_folder)
    else:
        stream_df = source.stream(_STREAM_SOURCES[options.job], options.files_per_batch)
    match options.job:
        case "recordings":
            return ingest_recordings(namespace, stream_df)
        case "audio":
            speech_backend, model_backend = (
                _create_backend(spec, source, options)
                for spec in (options.speech, options.scorer)
            )
            audio_flow.seed_rubric(namespace, source.read(RUBRIC))
            return process_recordings_to_gold(
                namespace,
                stream_df,
                lambda: _read_recordings(source, options),
                speech_backend,
                model_backend,
            )
        case "stitch":
            return calls.stitch_lines(namespace, stream_df)
        case "sessions":
            return sessions.detect_sessions(namespace, stream_df)
        case "gaps":
            reconciler = ExportReconciler(namespace)
            reconciler.start(
                stream_df, source.stream(INTERACTIONS, options.files_per_batch)
            ).awaitTermination()
            return reconciler.gaps()
        case "score":
            rubric = Rubric.load(source.read(RUBRIC), "transcript")
            scorer = _create_backend(options.scorer, source, options)
            return calls.score_finished_calls(
                namespace, stream_df, source.read(LINES), rubric, scorer
            )
        case "monitor":
            return monitoring.monitor_judge(namespace, stream_df)
        case "agreement":
            return monitoring.monitor_agreement(
                namespace, stream_df, source.read(SCORECARD)
            )
        case "compliance":
            return monitoring.raise_compliance_alerts(namespace, stream_df)


def _get_output_namespace(source: DataFolder, options: argparse.Namespace) -> Namespace:
    return Namespace(source.spark, options.output, options.namespace)


def _create_backend(
    spec: str, source: DataFolder, options: argparse.Namespace
) -> Backend:
    if spec == "replay":
        return ReplayBackend(source.read(REPLY_LOG))
    if spec == "cues":
        return CueBackend(source.read(CUES), source.read(RUBRIC))
    connect = pkgutil.resolve_name(spec)
    policy = _policy(options, attempts=1)
    hosted_backend = HostedBackend(
        source.spark, connect, spec, options.concurrency, options.model_tasks, policy
    )
    return CachingBackend(
        hosted_backend, _get_output_namespace(source, options), options.attempts
    )


def _create_embedder(options: argparse.Namespace) -> Embedder:
    if options.embedder is None:
        return hashed_embedding
    return hosted_embedder(
        pkgutil.resolve_name(options.embedder),
        policy=_policy(options, options.attempts),
    )


def _policy(options: argparse.Namespace, attempts: int) -> CallPolicy:
    return CallPolicy(
        options.quota,
        slots=options.slots,
        deadline_seconds=options.deadline,
        attempts=attempts,
        outage_after=options.outage_after,
    )


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--data",
        default=".",
        help="folder of input tables, each stored as <table>.parquet",
    )
    input_args.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    input_args.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    output_args = argparse.ArgumentParser(add_help=False, parents=[input_args])
    output_args.add_argument(
        "--output", required=True, help="folder in which the job keeps its tables"
    )
    output_args.add_argument(
        "--namespace", help="catalog database under which SQL users find them"
    )
    model_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    model_args.add_argument(
        "--attempts", type=int, default=3, help="tries per request in each run"
    )
    model_args.add_argument(
        "--model-tasks", type=int, help="number of tasks that call a hosted model"
    )
    model_args.add_argument(
        "--concurrency",
        type=int,
        default=4,
        help="requests that each task keeps in flight",
    )
    model_args.add_argument(
        "--quota",
        type=int,
        help="most requests a minute to each hosted model, from all tasks",
    )
    model_args.add_argument(
        "--slots", type=int, help="most tasks that run at once, if the cluster can grow"
    )
    model_args.add_argument(
        "--deadline", type=float, help="seconds after which a request is given up"
    )
    model_args.add_argument(
        "--outage-after",
        type=int,
        help="failures in a row after which a task stops asking",
    )
    embedding_args = argparse.ArgumentParser(add_help=False, parents=[model_args])
    embedding_args.add_argument(
        "--embedder", help="module:function that connects to an embedding model"
    )

    parser = argparse.ArgumentParser(
        prog="convoqa", description="Grade customer conversations on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    init_parser = subparsers.add_parser(
        "init",
        parents=[input_args],
        help="add default rubrics and cues where --data has none",
    )
    init_parser.set_defaults(run=_write_defaults)

    query_parser = subparsers.add_parser(
        "query", parents=[input_args], help="run one ready-made query"
    )
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query_parser.add_argument(
        "--save", help="new folder to which the result is written as Parquet"
    )
    query_parser.set_defaults(run=_run_query)

    transcripts_parser = subparsers.add_parser(
        "transcripts", parents=[model_args], help="stitch, score, judge and report"
    )
    transcripts_parser.add_argument("--scorer", default="cues", help=_BACKEND_HELP)
    transcripts_parser.add_argument("--judge", default="cues", help=_BACKEND_HELP)
    transcripts_parser.add_argument(
        "--annotator",
        help="module:function of a model that labels, summarises and masks",
    )
    transcripts_parser.add_argument(
        "--skip-validation", action="store_true", help="leave out the seven scorers"
    )
    transcripts_parser.set_defaults(run=_run_transcripts)

    live_parser = subparsers.add_parser(
        "live", parents=[model_args], help="grade calls as they close, from two streams"
    )
    live_parser.add_argument("--scorer", default="cues", help=_BACKEND_HELP)
    live_parser.add_argument("--judge", default="cues", help=_BACKEND_HELP)
    live_parser.add_argument(
        "--every", help="keep running, with a batch so often, such as '10 seconds'"
    )
    live_parser.add_argument(
        "--silence",
        type=int,
        default=DEFAULT_CLOSING_POLICY.silence_seconds,
        help="seconds that end a call",
    )
    live_parser.add_argument(
        "--delay",
        type=int,
        default=DEFAULT_CLOSING_POLICY.delay_seconds,
        help="seconds to wait for late lines",
    )
    live_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most files of each table to take in one micro-batch",
    )
    live_parser.add_argument(
        "--compact",
        action="store_true",
        help="first merge the small files of earlier batches",
    )
    live_parser.add_argument(
        "--retry-unanswered",
        action="store_true",
        help="first ask again what a model left unanswered",
    )
    live_parser.set_defaults(run=_run_live)

    audio_parser = subparsers.add_parser(
        "audio",
        parents=[embedding_args],
        help="register, transcribe, assess, index and report",
    )
    audio_parser.add_argument("--speech", required=True, help=_BACKEND_HELP)
    audio_parser.add_argument("--model", default="cues", help=_BACKEND_HELP)
    audio_parser.add_argument(
        "--wav-folder",
        help="read WAV files from here instead of from the recordings table",
    )
    audio_parser.add_argument(
        "--limit", type=int, help="most files to send to the models in this run"
    )
    audio_parser.add_argument(
        "--give-up-after",
        type=int,
        help="number of runs after which a failing file is skipped",
    )
    audio_parser.set_defaults(run=_run_audio)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[model_args],
        help="work off the files added to a table, then stop",
    )
    stream_parser.add_argument("job", choices=_STREAM_SOURCES)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one micro-batch"
    )
    stream_parser.add_argument("--scorer", default="cues", help=_BACKEND_HELP)
    stream_parser.add_argument("--speech", default="replay", help=_BACKEND_HELP)
    stream_parser.add_argument(
        "--wav-folder", help="watch this folder instead of the recordings table"
    )
    stream_parser.set_defaults(run=_run_stream)

    reviews_parser = subparsers.add_parser(
        "reviews",
        parents=[output_args],
        help="merge supervisors' reviews and settle the queue",
    )
    reviews_parser.add_argument("upload", help="CSV file or folder")
    reviews_parser.set_defaults(run=_run_reviews)

    tune_parser = subparsers.add_parser(
        "tune",
        parents=[model_args],
        help="recalibrate the judge and revise its instructions",
    )
    tune_parser.add_argument("--judge", default="cues", help=_BACKEND_HELP)
    tune_parser.set_defaults(run=_run_tuning)

    learn_parser = subparsers.add_parser(
        "learn",
        parents=[output_args],
        help="train a model that the flows use from then on",
    )
    learn_parser.add_argument("what", choices=("names", "wordings", "topics"))
    learn_parser.set_defaults(run=_run_learning)

    index_parser = subparsers.add_parser(
        "index",
        parents=[embedding_args],
        help="sync the search index and file it by cell",
    )
    index_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="fit the cells again even if they are not worn",
    )
    index_parser.set_defaults(run=_run_indexing)

    search_parser = subparsers.add_parser(
        "search",
        parents=[embedding_args],
        help="find the assessed recordings nearest to a text",
    )
    search_parser.add_argument("text")
    search_parser.add_argument("--queue", help="only calls of this queue")
    search_parser.add_argument("--sentiment", help="only calls of this sentiment")
    search_parser.add_argument(
        "--flagged",
        action=argparse.BooleanOptionalAction,
        help="only calls that need a review",
    )
    search_parser.add_argument(
        "--recall",
        type=float,
        default=RECALL,
        help="share of the true hits to find; 1 is exact",
    )
    search_parser.set_defaults(run=_run_search)

    publish_parser = subparsers.add_parser(
        "publish", parents=[output_args], help="store the SQL functions in the catalog"
    )
    publish_parser.add_argument(
        "--wav-folder", help="offer these WAV files instead of the recordings table"
    )
    publish_parser.set_defaults(run=_run_publishing)

    audit_parser = subparsers.add_parser(
        "audit", parents=[output_args], help="run and log all data checks"
    )
    audit_parser.add_argument(
        "--stored",
        action="store_true",
        help="check the tables under --output, not those in --data",
    )
    audit_parser.set_defaults(run=_run_audit)
    return parser
