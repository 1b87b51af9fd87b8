"""Temporal analysis of the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import history, lifetimes
from wedgework.operators.graph import Graph
from wedgework.plans.inputs import follow_arcs, build_graph_cte
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import new_scratch_path
from wedgework.sources.tables import read_table

_DATED_ARCS = "SELECT * FROM follow_arcs WHERE src <> dst AND followed_at IS NOT NULL"
_DATED_GRAPH = f"""{build_graph_cte(_DATED_ARCS)},
edge_times AS (
    SELECT least(f.src, f.dst) AS src, greatest(f.src, f.dst) AS dst,
           min(epoch_us(followed_at)) AS since
    FROM ({_DATED_ARCS}) f GROUP BY 1, 2),
triangle_times AS (
    SELECT list_sort(list(since)) AS times
    FROM (SELECT *, unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM triangle_list)
         JOIN edge_times USING (src, dst)
    GROUP BY a, b, c)
"""


def _load_timestamped_graph(spark: SparkSession, data_dir: str) -> Graph:
    return history.timestamped_graph(
        read_table(spark, data_dir, "follow_arcs"), "followed_at"
    )


def triangle_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative edge and triangle counts by month."""
    return history.triangle_growth(_load_timestamped_graph(spark, data_dir))


TRIANGLE_GROWTH_SQL = f"""{_DATED_GRAPH},
months AS (
    SELECT date_trunc('month', make_timestamp(since))::DATE AS month_start,
           count(*) FILTER (is_edge) AS new_edges, count(*) FILTER (NOT is_edge) AS new_triangles
    FROM (SELECT since, true AS is_edge FROM edge_times
          UNION ALL SELECT times[3], false FROM triangle_times)
    GROUP BY 1)
SELECT *, (sum(new_edges) OVER so_far)::BIGINT AS total_edges,
       (sum(new_triangles) OVER so_far)::BIGINT AS total_triangles
FROM months WINDOW so_far AS (ORDER BY month_start)
"""


def closure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between wedge formation and closure by a third edge."""
    return history.closure_delays(_load_timestamped_graph(spark, data_dir))


CLOSURE_DELAYS_SQL = f"""{_DATED_GRAPH}
SELECT delay_days, count(*) AS triangles, max(share) AS cumulative_share
FROM (SELECT (times[3] - times[2]) // 86400000000 AS delay_days,
             cume_dist() OVER (ORDER BY delay_days) AS share
      FROM triangle_times)
GROUP BY delay_days
"""


def triangle_lifetimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validity intervals of each triangle.

    Also write the edge validity intervals, derived from the follow snapshot and its change feed.
    """
    output_dir = output_dir or new_scratch_path(spark, "edge-history")
    events = read_table(spark, data_dir, "edge_events")
    with HadoopPath(spark, output_dir).published() as staging_path:
        lifetimes.edge_spans(follow_arcs(spark, data_dir), events).write.parquet(
            str(staging_path)
        )
    return lifetimes.triangle_spans(spark.read.parquet(output_dir))


_CHANGES = """
SELECT src, dst, -9223372036854775807 AS instant, true AS present FROM follow_arcs WHERE src <> dst
UNION
SELECT src, dst, epoch_us(event_time), arg_max(op, event_id) = 'add' FROM edge_events
WHERE src <> dst AND event_time IS NOT NULL AND op IN ('add', 'remove') GROUP BY ALL
"""
TRIANGLE_LIFETIMES_SQL = f"""{build_graph_cte(_CHANGES)},
changes AS ({_CHANGES}),
sides AS (
    SELECT *, unnest([a, b, a, c, b, c]) AS src, unnest([b, a, c, a, c, b]) AS dst,
           unnest([1, 1, 2, 2, 3, 3]) AS side
    FROM triangle_list),
instants AS (SELECT DISTINCT a, b, c, instant FROM sides JOIN changes USING (src, dst)),
states AS (
    SELECT a, b, c, instant, count(DISTINCT side) FILTER (present) = 3 AS holds
    FROM (FROM instants JOIN sides USING (a, b, c)) ASOF JOIN changes USING (src, dst, instant)
    GROUP BY ALL),
flips AS (
    FROM states QUALIFY holds <> lag(holds, 1, false) OVER (PARTITION BY a, b, c ORDER BY instant))
SELECT a AS id_a, b AS id_b, c AS id_c, (row_number() OVER in_time + 1) // 2 AS span_no,
       make_timestamp(nullif(instant, -9223372036854775807)) AS formed_at,
       make_timestamp(lead(instant) OVER in_time) AS broken_at
FROM flips WINDOW in_time AS (PARTITION BY a, b, c ORDER BY instant) QUALIFY holds
"""
