"""Streaming queries and the upsert job: same rows as their expected-result SQL,
and a stop followed by a restart neither loses nor repeats input."""

import os
import shutil

import pytest

from lodestar.plans import upsert
from lodestar.sources.tables import load_table
from lodestar.streaming import queries as streams
from lodestar.streaming import running
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    (streams.ingest_point_stream_from_tables, streams.INGEST_POINT_STREAM_SQL),
    (streams.ingest_adjacency_stream_from_tables, streams.INGEST_ADJACENCY_STREAM_SQL),
    (streams.streaming_in_degree_from_tables, streams.STREAMING_IN_DEGREE_SQL),
    (streams.in_degree_daily_from_tables, streams.IN_DEGREE_DAILY_SQL),
    (streams.streaming_cluster_partials_from_tables, streams.STREAMING_CLUSTER_PARTIALS_SQL),
    (streams.daily_cluster_counts_from_tables, streams.DAILY_CLUSTER_COUNTS_SQL),
    (upsert.in_degree_upsert_from_tables, upsert.IN_DEGREE_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_stream_matches_sql(spark, folder, query, sql):
    path = tables_dir(folder)
    assert_same_rows(query(spark, path), duck(path), sql)


def _split_edges(spark, source, folder, parts):
    """Copy the edges table into ``parts`` files (edges.parquet, then
    edges-<i>.parquet), in row order, so that a stream sees them arrive one
    after another."""
    rows = spark.read.parquet(source).coalesce(1).collect()
    schema = spark.read.parquet(source).schema
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1)
        out = os.path.join(folder, f"_chunk{i}")
        chunk.write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        name = "edges.parquet" if i == 0 else f"edges-{i}.parquet"
        paths.append((os.path.join(out, part), os.path.join(folder, name)))
    return paths


def test_streaming_in_degree_survives_restart(spark, tmp_path):
    source = os.path.join(tables_dir("sf0.001"), "edges.parquet")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    pieces = _split_edges(spark, source, str(tmp_path), 3)
    shutil.copy(pieces[0][0], pieces[0][1].replace(str(tmp_path), str(incoming)))
    table_file = str(incoming / "edges.parquet")
    state = str(tmp_path / "state")
    streams.streaming_in_degree(spark, table_file, state)
    for src, dst in pieces[1:]:
        shutil.copy(src, dst.replace(str(tmp_path), str(incoming)))
    # A second run with the same state picks up only the new files.
    result = streams.streaming_in_degree(spark, table_file, state)
    again = streams.streaming_in_degree(spark, table_file, state)
    con = duck(tables_dir("sf0.001"))
    assert_same_rows(result, con, streams.STREAMING_IN_DEGREE_SQL)
    assert_same_rows(again, con, streams.STREAMING_IN_DEGREE_SQL)


def test_ingest_twice_adds_nothing(spark, tmp_path):
    lines_file = os.path.join(tables_dir("sf0.001"), "point_lines.parquet")
    state = str(tmp_path / "state")
    first = streams.ingest_point_stream(spark, lines_file, state).count()
    second = streams.ingest_point_stream(spark, lines_file, state).count()
    assert first == second > 0


def test_upsert_rerun_counts_once(spark, tmp_path):
    edges = load_table(spark, tables_dir("sf0.001"), "edges")
    table = str(tmp_path / "table")
    first = edges.where("seen_at < '2026-03-03'")
    once = sorted(map(tuple, upsert.in_degree_upsert(spark, first, table).collect()), key=str)
    assert once == sorted(map(tuple, upsert.in_degree_upsert(spark, first, table).collect()), key=str)
    final = upsert.in_degree_upsert(spark, edges, table)
    assert_same_rows(final, duck(tables_dir("sf0.001")), upsert.IN_DEGREE_UPSERT_SQL)


def test_upsert_counts_late_links(spark, tmp_path):
    def merged(*links):
        edges = spark.createDataFrame(links, "dst long, day string").selectExpr("dst", "to_timestamp(day) AS seen_at")
        return {r["id"]: r["in_degree"] for r in upsert.in_degree_upsert(spark, edges, str(tmp_path / "late")).collect()}

    links = [(1, "2026-03-01"), (1, "2026-03-01"), (None, "2026-03-01"), (1, "2026-03-02"), (2, None)]
    late = [(1, "2026-03-01"), (3, "2026-03-01"), (None, "2026-03-01"), (2, None)]
    assert merged(*links) == {1: 3, None: 1, 2: 1}
    assert merged(*links, *late) == {1: 4, None: 2, 2: 2, 3: 1}
    assert merged(*links, *late) == {1: 4, None: 2, 2: 2, 3: 1}


def test_upsert_counts_late_links_delivered_alone(spark, tmp_path):
    table = str(tmp_path / "late")
    def merged(delivery, *ids):
        edges = spark.createDataFrame([(i, "2026-03-01") for i in ids], "dst long, day string").selectExpr("dst", "to_timestamp(day) AS seen_at")
        upsert.merge_links(spark, edges, table, delivery, most_parts=3)
        return {r["id"]: r["in_degree"] for r in upsert.current_table(spark, table).collect()}

    assert merged("daily", 1, 1, 2) == {1: 2, 2: 1}
    for _ in range(2):
        assert merged("late", 1, 3) == {1: 3, 2: 1, 3: 1}
    for _ in range(4):  # folded in between
        assert merged("daily", 1, 1, 2) == {1: 3, 2: 1, 3: 1}
    assert len(upsert._parts(spark, table)[1]) <= 3


def test_daily_counts_use_utc_days_in_any_session_zone(spark):
    path = tables_dir("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = streams.in_degree_daily_from_tables(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(spark.createDataFrame(rows, "day date, id bigint, in_degree bigint"), duck(path),
                     streams.IN_DEGREE_DAILY_SQL)


def test_daily_counts_over_several_micro_batches(spark, tmp_path):
    source = os.path.join(tables_dir("sf0.001"), "edges.parquet")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for src, dst in _split_edges(spark, source, str(tmp_path), 3):
        shutil.copy(src, dst.replace(str(tmp_path), str(incoming)))
    # One file per trigger: the watermark moves between the three batches.
    result = streams.in_degree_daily(spark, str(incoming / "edges.parquet"), str(tmp_path / "state"),
                                     max_files_per_trigger=1)
    batches = {p.name for p in (tmp_path / "state" / "updates").iterdir() if p.name.startswith("batch_id=")}
    assert len(batches) >= 3
    assert_same_rows(result, duck(tables_dir("sf0.001")), streams.IN_DEGREE_DAILY_SQL)


def test_running_counts_are_folded(spark, tmp_path):
    incoming, updates = tmp_path / "incoming", str(tmp_path / "updates")
    for i in range(7):
        spark.range(i, 10).coalesce(1).write.parquet(str(incoming / str(i)))

    def run() -> dict:
        links = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(incoming))
        counts = links.groupBy("id").count()
        running.run_to_end(running.upsert_updates(counts, updates, str(tmp_path / "checkpoint"), ["id"], fold_after=3))
        assert len(running.unfolded_batches(spark, updates)) < 3
        return {r["id"]: r["count"] for r in running.current_rows(spark, updates, ["id"], ["count"]).collect()}

    assert run() == {i: min(i + 1, 7) for i in range(10)}
    # A snapshot that was not finished is left aside, and later batches go on from the last one.
    spark.range(3).selectExpr("id", "99L AS count").write.parquet(updates + "_folded/unfinished")
    spark.range(1).coalesce(1).write.parquet(str(incoming / "7"))
    assert run() == {i: min(i + 1, 7) + (i == 0) for i in range(10)}
