"""Registration of expressions as named SQL functions."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from convoqa.functions.expressions import literal


class SqlFunction(NamedTuple):
    """A SQL function definition. ``inputs`` maps extra body parameters ("name type") to their expressions.

    Each input is evaluated once, before the body. Unlike lambdas in the body, it may contain a subquery or model call.
    """

    name: str
    parameters: str
    body: str
    comment: str
    inputs: dict[str, str] | None = None
    returns_table: bool = False

    def create(self, spark: SparkSession, database: str | None = None) -> None:
        """Create or replace the function: persistent in ``database`` if given, otherwise session-scoped."""
        body = self.body
        prefix = f"{database}." if database else ""
        if self.inputs:
            parameters = ", ".join([*self.inputs, self.parameters])
            helper = SqlFunction(
                f"finish_{self.name}", parameters, body, f"The last step of {self.name}"
            )
            helper.create(spark, database)
            arguments = [
                *self.inputs.values(),
                *(parameter.split()[0] for parameter in self.parameters.split(",")),
            ]
            body = f"{prefix}{helper.name}({', '.join(arguments)})"
        spark.sql(f"""
            CREATE OR REPLACE {"" if database else "TEMPORARY"} FUNCTION {prefix}{self.name}({self.parameters})
            {"RETURNS TABLE" if self.returns_table else ""} COMMENT {literal(self.comment)}
            RETURN {body}""")

    def calling(self, database: str, names: Iterable[str]) -> "SqlFunction":
        """Return a copy with calls to ``names`` qualified by ``database``, so they resolve from any current database."""
        literal_or_call = re.compile(
            rf"'(?:[^'\\]|\\.)*+'|\b({'|'.join(names)})\(", re.DOTALL
        )

        def qualify_calls(sql: str) -> str:
            return literal_or_call.sub(
                lambda match: f"{database}.{match[0]}" if match[1] else match[0], sql
            )

        inputs = {
            parameter: qualify_calls(value)
            for parameter, value in (self.inputs or {}).items()
        }
        return self._replace(body=qualify_calls(self.body), inputs=inputs)
