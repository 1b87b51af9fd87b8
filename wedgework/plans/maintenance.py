"""Upload ingestion and incremental updates of stored results from the arc event feed.

When rerun with the same ``output_dir``, the refreshes process only new events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.jobs import uploads
from wedgework.jobs.stored_graph import (
    ARCS,
    DEGREE_LOG,
    TOTALS,
    StoredGraph,
    batches_by_arrival,
)
from wedgework.plans.inputs import (
    FOLLOW_GRAPH_WITH_LOOPS_CTE,
    build_parsed_fields_sql,
    follow_arcs,
    build_graph_cte,
)
from wedgework.sources.scratch import new_scratch_path
from wedgework.sources.store import Store, Table
from wedgework.sources.tables import read_table


def edge_ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads as typed edges, quarantine invalid lines, and return each line's status."""
    store = Store(spark, output_dir or new_scratch_path(spark, "uploads"))
    return uploads.load_uploads(read_table(spark, data_dir, "upload_lines"), store)


EDGE_INGEST_QUARANTINE_SQL = f"""
SELECT line_id, upload_id,
       CASE WHEN len(fields) < 2 THEN 'skipped'
            WHEN NOT regexp_full_match(fields[1] || ' ' || fields[2], '[+-]?[0-9]+ [+-]?[0-9]+')
                THEN 'malformed'
            WHEN list_count(numbers[1:2]) < 2 THEN 'overflow'
            ELSE 'edge' END AS status,
       if(status = 'edge', numbers[1], NULL) AS src, if(status = 'edge', numbers[2], NULL) AS dst
FROM {build_parsed_fields_sql("upload_lines")}
"""


def upload_triangle_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return edge and triangle counts per upload; only malformed uploads fail."""
    output_dir = output_dir or new_scratch_path(spark, "upload-counts")
    uploads.count_uploads(read_table(spark, data_dir, "upload_lines"), output_dir)
    return spark.read.parquet(output_dir)


UPLOAD_TRIANGLE_COUNTS_SQL = f"""
WITH lines AS ({EDGE_INGEST_QUARANTINE_SQL}),
pairs AS (
    SELECT DISTINCT upload_id, least(src, dst) AS a, greatest(src, dst) AS b
    FROM lines WHERE src <> dst),
closed AS (
    SELECT x.upload_id FROM pairs x JOIN pairs y ON y.upload_id = x.upload_id AND y.a = x.b
    SEMI JOIN pairs z ON z.upload_id = x.upload_id AND z.a = x.a AND z.b = y.b),
verdicts AS (
    SELECT upload_id AS id, count(*) FILTER (status IN ('malformed', 'overflow')) AS bad_lines
    FROM lines GROUP BY upload_id)
SELECT id AS upload_id, if(bad_lines = 0, 'ok', 'failed') AS status, bad_lines,
       if(bad_lines = 0, (SELECT count(*) FROM pairs WHERE upload_id = id), NULL) AS edges,
       if(bad_lines = 0, (SELECT count(*) FROM closed WHERE upload_id = id), NULL) AS triangles
FROM verdicts
"""


def edge_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the crawled arcs, merge the event feed in batches, and return the updated arcs."""
    graph = _init_stored_graph(spark, data_dir, output_dir, ARCS)
    for batch in batches_by_arrival(
        read_table(spark, data_dir, "edge_events"), count=3
    ):
        graph.apply_events(batch)
    return graph.arcs()


DECIDING_EVENTS = """
SELECT src, dst, op, event_id FROM edge_events
WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1
"""
EDGE_TABLE_MERGE_SQL = f"""
SELECT src, dst, event_id AS last_event_id
FROM (SELECT DISTINCT src, dst FROM follow_arcs WHERE src IS NOT NULL AND dst IS NOT NULL)
     FULL JOIN ({DECIDING_EVENTS}) USING (src, dst)
WHERE op IS DISTINCT FROM 'remove'
"""
_BEFORE = FOLLOW_GRAPH_WITH_LOOPS_CTE
_AFTER = build_graph_cte(EDGE_TABLE_MERGE_SQL)


def degree_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the crawled graph's degrees, apply the event feed, and return the degree changes."""
    graph = _init_stored_graph(spark, data_dir, output_dir, DEGREE_LOG)
    graph.apply_events(read_table(spark, data_dir, "edge_events"))
    degree_log = graph.store.read(DEGREE_LOG)
    return degree_log.filter(F.col("version") == graph.store.version).drop("version")


DEGREE_TABLE_REFRESH_SQL = f"""
SELECT id, coalesce(earlier.degree, 0) AS old_degree, coalesce(later.degree, 0) AS new_degree,
       CASE WHEN old_degree = 0 THEN 'insert' WHEN new_degree = 0 THEN 'delete' ELSE 'update' END
           AS change_kind
FROM ({_BEFORE} FROM degrees) earlier FULL JOIN ({_AFTER} FROM degrees) later USING (id)
WHERE old_degree <> new_degree
"""


def triangle_count_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the crawled edges and triangle count, apply events, and return the count changes."""
    graph = _init_stored_graph(spark, data_dir, output_dir, TOTALS)
    graph.apply_events(read_table(spark, data_dir, "edge_events"))
    return graph.totals().selectExpr(
        "triangles - created + destroyed AS triangles_before",
        "created",
        "destroyed",
        "triangles AS triangles_after",
    )


TRIANGLE_COUNT_REFRESH_SQL = f"""
SELECT count(earlier.a) AS triangles_before, count(*) - count(earlier.a) AS created,
       count(*) - count(later.a) AS destroyed, count(later.a) AS triangles_after
FROM ({_BEFORE} FROM triangle_list) earlier
     FULL JOIN ({_AFTER} FROM triangle_list) later USING (a, b, c)
"""


def _init_stored_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None, keep: Table
) -> StoredGraph:
    graph = StoredGraph(
        Store(spark, output_dir or new_scratch_path(spark, "graph")), [keep]
    )
    graph.load_crawl(follow_arcs(spark, data_dir))
    return graph
