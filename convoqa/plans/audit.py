"""Run the data quality checks and log their results."""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.numbers import percent
from convoqa.operators import checks
from convoqa.operators.relational import union_all
from convoqa.session import materialize, run_concurrently
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    BRONZE,
    CHECK_LOG,
    GOLD,
    REPLY_LOG,
    RUBRIC,
    SILVER,
    Table,
)

log = logging.getLogger(__name__)

TableSource = DataFolder | Namespace

LATEST_RESULTS_VIEW = "latest_check_results"
LATEST_FAILURES_VIEW = "latest_check_failures"

_CHECK_ID_COLUMNS = ("table_name", "column_name", "rubric_set", "check_name")


class _MissingTableError(Exception):
    pass


def _require_table(source: TableSource, table: Table) -> DataFrame:
    df = source.find(table)
    if df is None:
        raise _MissingTableError(f"The table {table.name} does not exist.")
    return df


SUITES: dict[str, Callable[[TableSource], DataFrame]] = {
    "check_schema": lambda source: checks.check_schema(source.spark, source.find),
    "check_rubric": lambda source: checks.check_rubric(_require_table(source, RUBRIC)),
    "check_replies": lambda source: checks.check_replies(
        _require_table(source, REPLY_LOG)
    ),
    "check_lineage": lambda source: checks.check_lineage(
        *(_require_table(source, table) for table in (BRONZE, SILVER, GOLD))
    ),
    "check_gold": lambda source: checks.check_gold(_require_table(source, GOLD)),
}


def run_audit(
    source: TableSource, namespace: Namespace, suites: Iterable[str] = tuple(SUITES)
) -> DataFrame:
    """Run ``suites`` on the tables of ``source``, log the results, and return the ``audit_summary``.

    A suite is recorded as skipped if its table is missing, and as failed if it raises a Spark error;
    neither stops the other suites. Each failure is logged as a warning and exposed in a SQL view.
    """
    results = union_all(
        run_concurrently(
            source.spark, [partial(_run_suite, source, name) for name in suites]
        )
    )
    namespace.append(
        CHECK_LOG,
        results.selectExpr("*", "current_timestamp() AS checked_at").coalesce(1),
    )
    namespace.create_view(
        LATEST_RESULTS_VIEW,
        f"""SELECT * EXCEPT (age) FROM (
            SELECT *, rank() OVER (PARTITION BY suite ORDER BY checked_at DESC) AS age
            FROM {namespace.sql_name(CHECK_LOG)})
        WHERE age = 1""",
    )
    latest_view = f"{namespace.name}.{LATEST_RESULTS_VIEW}"
    namespace.create_view(
        LATEST_FAILURES_VIEW, f"SELECT * FROM {latest_view} WHERE status = 'FAIL'"
    )
    for failure in results.filter("status = 'FAIL'").coalesce(1).toLocalIterator():
        log.warning(
            "%s failed %s: %s", failure.suite, failure.check_name, failure.detail
        )
    return audit_summary(namespace.spark.table(latest_view))


def _run_suite(source: TableSource, suite: str) -> DataFrame:
    try:
        results = SUITES[suite](source)
        id_columns = [name for name in results.columns if name in _CHECK_ID_COLUMNS]
        detail_columns = [
            name for name in results.columns if name not in (*id_columns, "status")
        ]
        log_columns = aliased_columns(
            suite=literal(suite),
            check_name=f"concat_ws('.', {', '.join(id_columns)})",
            status="status",
            detail=f"to_json(struct({', '.join(detail_columns)}))",
        )
        return materialize(results.select(*log_columns))
    except _MissingTableError as error:
        outcome = ("SKIPPED", str(error))
    except (PySparkException, Py4JJavaError) as error:
        outcome = ("FAIL", str(error).splitlines()[0])
    row_values = string_literals((suite, "can_run", *outcome))
    return source.spark.sql(
        f"VALUES ({row_values}) AS results(suite, check_name, status, detail)"
    )


def audit_summary(results: DataFrame) -> DataFrame:
    """Count passed, failed and skipped checks per suite, with an ``all`` row for the totals."""
    tagged = results.selectExpr("explode(array(suite, 'all')) AS suite", "status")
    all_suites = results.sparkSession.sql(
        f"SELECT explode(array({string_literals((*SUITES, 'all'))})) AS suite"
    )
    counts = aliased_columns(
        total="count(status)",
        passed="count_if(status = 'PASS')",
        failed="count_if(status = 'FAIL')",
        skipped="count_if(status = 'SKIPPED')",
        pass_rate=percent("count_if(status != 'FAIL')", "count(status)"),
    )
    return union_all([tagged, all_suites]).groupBy("suite").agg(*counts)
