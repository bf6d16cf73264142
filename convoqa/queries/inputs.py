"""Shared helpers for loading query inputs from a data folder."""

from functools import partial

from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal
from convoqa.models.backends import ReplayBackend
from convoqa.models.rubric import Rubric
from convoqa.operators.stitching import repartition_lines
from convoqa.session import run_concurrently, repartition_for_compute
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import LINES, REPLY_LOG, REQUESTS, RUBRIC, Table


class QueryInputs(DataFolder):
    """A data folder with accessors for the reply log, rubrics and saved analyst requests."""

    def read_spread(self, table: Table) -> DataFrame:
        """Read ``table`` and repartition it for CPU-intensive text processing."""
        return (
            repartition_lines(self.read(table))
            if table == LINES
            else repartition_for_compute(self.read(table))
        )

    def logged_models(self) -> ReplayBackend:
        return ReplayBackend(self.read(REPLY_LOG))

    def rubric(self, rubric_set: str) -> Rubric:
        return Rubric.load(self.read(RUBRIC), rubric_set)

    def requests(self, kind: str) -> DataFrame:
        return self.read(REQUESTS).filter(f"kind = {literal(kind)}")

    def copy_into(self, namespace: Namespace, *tables: Table) -> None:
        """Append the rows of ``tables`` to the tables of the same name in ``namespace``."""
        run_concurrently(
            self.spark,
            [partial(namespace.append, table, self.read(table)) for table in tables],
        )

    def working_copy(self, *tables: Table) -> Namespace:
        """Create a scratch namespace populated with copies of ``tables``."""
        namespace = Namespace.scratch(self.spark)
        self.copy_into(namespace, *tables)
        return namespace
