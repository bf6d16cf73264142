"""Data profiling: row counts, distinct counts, percentiles and value distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from convoqa.functions.expressions import literal, aliased_columns
from convoqa.functions.times import export_day
from convoqa.operators.relational import unpivot_expr, union_all

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def profile_raw_tables(lines: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each raw table's size, null ID count, and distinct call, agent and queue counts."""
    return union_all(
        [
            _profile_table(
                "transcripts_raw", lines, "interaction_id", "internal_participants"
            ),
            _profile_table(
                "interactions_raw", interactions, "conversation_id", "users", "queue"
            ),
        ]
    )


def _profile_table(
    table_name: str,
    df: DataFrame,
    call_col: str,
    agent_col: str,
    queue_col: str | None = None,
) -> DataFrame:
    per_call = df.groupBy(*filter(None, (call_col, agent_col, queue_col))).agg(
        *aliased_columns(row_count="count(*)")
    )
    return per_call.agg(
        *aliased_columns(
            table_name=literal(table_name),
            total_rows="coalesce(sum(row_count), 0)",
            total_columns=str(len(df.columns)),
            null_ids=f"coalesce(sum(IF({call_col} IS NULL, row_count, 0)), 0)",
            calls=f"count(DISTINCT {call_col})",
            agents=f"count(DISTINCT {agent_col})",
            queues=(
                f"count(DISTINCT {queue_col})" if queue_col else "cast(NULL AS bigint)"
            ),
            rows_per_call=f"try_divide(sum(row_count), count(DISTINCT {call_col}))",
        )
    )


def approx_profile_raw_lines(lines: DataFrame) -> DataFrame:
    """Count lines and approximate distinct calls, agents and callers, per day and in an ``all`` total row.

    Only HyperLogLog sketches are shuffled, and the total is their union, so the export is scanned once.
    """
    distinct_cols = {
        "calls": "interaction_id",
        "agents": "internal_participants",
        "callers": "external_participants",
    }
    # Sketches ignore empty strings, so add a prefix to count them as a distinct value.
    sketches = {
        name: f"hll_sketch_agg(concat('=', {column}), {_SKETCH_BITS})"
        for name, column in distinct_cols.items()
    }
    by_day = lines.groupBy(*aliased_columns(day=export_day("transcript_start_time")))
    daily = by_day.agg(*aliased_columns(line_count="count(*)", **sketches))
    zero_total = lines.sparkSession.sql("SELECT 'all' AS call_day, 0L AS line_count")
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_cols
    }
    return (
        union_all(
            [
                daily.selectExpr(
                    "explode(array(day, 'all')) AS call_day",
                    "line_count",
                    *distinct_cols,
                ),
                zero_total,
            ]
        )
        .groupBy("call_day")
        .agg(*aliased_columns(line_count="sum(line_count)", **estimates))
    )


def duration_percentiles(interactions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate the p50, p90 and p99 duration per queue, with a relative rank error of at most 1/``accuracy``."""
    quantiles = f"approx_percentile(duration, array(0.5, 0.9, 0.99), {accuracy})"
    return (
        interactions.filter("duration > 0")
        .groupBy("queue")
        .agg(*aliased_columns(calls="count(*)", quantiles=quantiles))
        .selectExpr(
            "queue",
            "calls",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the occurrences of each value in ``columns``, including nulls, in a single pass."""
    values_expr = unpivot_expr(
        "column_name",
        {name: {"column_value": f"cast({name} AS string)"} for name in columns},
    )
    return (
        df.selectExpr(values_expr)
        .groupBy("column_name", "column_value")
        .agg(*aliased_columns(row_count="count(*)"))
    )


def value_distribution(*counts: DataFrame) -> DataFrame:
    """Union several ``value_counts`` results, sorted by column name and then by descending frequency."""
    return union_all(counts).orderBy("column_name", desc("row_count"), "column_value")


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table in ``layers``."""
    return union_all(
        df.agg(*aliased_columns(layer=literal(name), row_count="count(*)"))
        for name, df in layers.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its position, data type and non-null count."""

    def profile_table_columns(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = {
            name: {
                "column_position": str(position),
                "data_type": literal(data_type),
                "table_rows": "count(*)",
                "filled_rows": f"count({name})",
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        }
        return df.selectExpr(
            f"{literal(table_name)} AS table_name",
            unpivot_expr("column_name", column_stats),
        )

    return union_all(profile_table_columns(name, df) for name, df in tables.items())
