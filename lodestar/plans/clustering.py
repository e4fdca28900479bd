"""k-means queries over a folder of tables (``points``, ``start_centroids``,
``point_lines``).

Each iterative query keeps the valid points in memory (spilling to disk)
and runs one pass per step: a projection that picks the nearest centroid,
then a grouped average whose partial sums are combined inside every task.
Only the k new centroids return to the driver, which ships them with the
next step's projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geometry import Centroid, nearest
from lodestar.operators.clustering import (
    assign_nearest, centroids_frame, cluster_means, cluster_partials, cluster_sizes as sizes_per_centroid,
    collect_centroids, lloyd_statistics, merge_partials, point_distances as distances_to_centroids,
    point_rejects, valid_points,
)
from lodestar.operators.sketches import approx_distance_quantiles
from lodestar.sources import lines as line_readers
from lodestar.sources.sinks import write_centroid_lines
from lodestar.sources.storage import new_run_dir
from lodestar.plans.lines import READ_POINTS_SQL
from lodestar.sources.tables import load_table, spread_small_input, table_path

FIVE_STEPS = 5
CONVERGENCE_EPSILON = 1e-6
CONVERGENCE_STEP_LIMIT = 100


def start_centroids(spark: SparkSession, tables: str) -> list[Centroid]:
    return collect_centroids(load_table(spark, tables, "start_centroids"))


def cached_points(df: DataFrame) -> DataFrame:
    """Persist points that several passes read. A scan with fewer
    partitions than task slots is spread out first, so that every pass uses
    the whole cluster."""
    return spread_small_input(df).persist(StorageLevel.MEMORY_AND_DISK)


def valid_xy(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    return valid_points(load_table(spark, tables, "points")).select(*extra, "x", "y")


def run_steps(points: DataFrame, start: Sequence[Centroid], max_steps: int,
              epsilon: float | None = None) -> tuple[list[list[Centroid]], list[float]]:
    """Lloyd steps from ``start``. Returns the centroid sets C0..Cs and the
    cost of each set that was used for an assignment.

    Without ``epsilon`` the loop stops early only when a step changes
    nothing, which leaves every later step unchanged too. With ``epsilon``
    it stops after the first step that drops no centroid and moves none by
    more than ``epsilon``. Without valid points no centroid is left after the
    first step, which ends the loop too."""
    history = [list(start)]
    costs: list[float] = []
    current = list(start)
    for _ in range(max_steps):
        stats = lloyd_statistics(points, current)
        costs.append(sum(row[4] for row in stats))
        new = [(cid, cx, cy) for cid, cx, cy, _, _ in stats]
        history.append(new)
        if not new:
            break
        if epsilon is not None:
            old = {cid: (cx, cy) for cid, cx, cy in current}
            settled = len(new) == len(current) and all(
                math.hypot(cx - old[cid][0], cy - old[cid][1]) <= epsilon for cid, cx, cy in new)
            current = new
            if settled:
                break
        else:
            unchanged = new == current
            current = new
            if unchanged:
                break
    return history, costs


def _final_centroids(spark: SparkSession, tables: str, steps: int) -> list[Centroid]:
    points = cached_points(valid_xy(spark, tables))
    try:
        history, _ = run_steps(points, start_centroids(spark, tables), steps)
    finally:
        points.unpersist()
    return history[-1]


# ---------------------------------------------------------------- queries


def point_rejects_query(spark: SparkSession, tables: str) -> DataFrame:
    """Point rows with a NULL, NaN or infinite coordinate, unchanged."""
    return point_rejects(load_table(spark, tables, "points"))


def point_distances(spark: SparkSession, tables: str) -> DataFrame:
    """(point_id, cid, distance) for every valid point row and start centroid."""
    return distances_to_centroids(valid_xy(spark, tables, "point_id"), start_centroids(spark, tables))


def assign_to_start_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """(point_id, x, y, cid): each valid point row with its nearest start
    centroid, the smaller cid winning ties."""
    return assign_nearest(valid_xy(spark, tables, "point_id"), start_centroids(spark, tables))


def cluster_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """(cid, n): valid points per start centroid, 0 for empty ones."""
    assigned = assign_nearest(valid_xy(spark, tables), start_centroids(spark, tables))
    return sizes_per_centroid(assigned, load_table(spark, tables, "start_centroids"))


def kmeans_step(spark: SparkSession, tables: str) -> DataFrame:
    """(cid, cx, cy): one Lloyd step from the start centroids; a centroid
    that attracts no point has no row."""
    assigned = assign_nearest(valid_xy(spark, tables), start_centroids(spark, tables))
    return cluster_means(assigned)


def batch_partials(spark: SparkSession, tables: str) -> DataFrame:
    """(batch_id, cid, sum_x, sum_y, n): mergeable per-batch summaries of
    the assignment to the start centroids."""
    assigned = assign_nearest(valid_xy(spark, tables, "batch_id"), start_centroids(spark, tables))
    return cluster_partials(assigned, by=("batch_id",))


def kmeans_five_steps(spark: SparkSession, tables: str) -> DataFrame:
    """(cid, cx, cy) after five steps from the start centroids; centroids
    that become empty are dropped for good."""
    return centroids_frame(spark, _final_centroids(spark, tables, FIVE_STEPS))


def kmeans_cost_per_step(spark: SparkSession, tables: str) -> DataFrame:
    """(step, clusters, cost): within-cluster sum of squared distances of
    the centroid sets C0..C5."""
    points = cached_points(valid_xy(spark, tables))
    try:
        history, costs = run_steps(points, start_centroids(spark, tables), FIVE_STEPS)
        if len(history) > len(costs):
            final = history[-1]
            costs.append(costs[-1] if not final or len(history) > 1 and history[-2] == final
                         else sum(r[4] for r in lloyd_statistics(points, final)))
    finally:
        points.unpersist()
    while len(history) < FIVE_STEPS + 1:  # an unchanged step repeats itself
        history.append(history[-1])
        costs.append(costs[-1])
    rows = [(s, len(history[s]), float(costs[s])) for s in range(FIVE_STEPS + 1)]
    return spark.createDataFrame(rows, "step int, clusters bigint, cost double")


def kmeans_reassignments_per_step(spark: SparkSession, tables: str) -> DataFrame:
    """(step, moved): point rows whose nearest centroid changes from step
    s-1 to step s, for s = 1..5. All six assignments are made in one pass."""
    points = cached_points(valid_xy(spark, tables))
    try:
        history, _ = run_steps(points, start_centroids(spark, tables), FIVE_STEPS)
        while len(history) < FIVE_STEPS + 1:
            history.append(history[-1])
        labels = [(nearest(history[s])[0] if history[s] else F.lit(None).cast("bigint")).alias(f"a{s}")
                  for s in range(FIVE_STEPS + 1)]
        moved = (points.select(*labels)
                 .agg(*[F.sum((F.col(f"a{s}") != F.col(f"a{s - 1}")).cast("long")).alias(f"m{s}")
                        for s in range(1, FIVE_STEPS + 1)])
                 .collect()[0])
    finally:
        points.unpersist()
    rows = [(s, int(moved[f"m{s}"] or 0)) for s in range(1, FIVE_STEPS + 1)]
    return spark.createDataFrame(rows, "step int, moved bigint")


def kmeans_until_converged(spark: SparkSession, tables: str, epsilon: float = CONVERGENCE_EPSILON,
                           limit: int = CONVERGENCE_STEP_LIMIT) -> DataFrame:
    """(cid, cx, cy, steps): steps until none moves more than ``epsilon``
    and none is dropped, or ``limit`` steps."""
    points = cached_points(valid_xy(spark, tables))
    try:
        history, _ = run_steps(points, start_centroids(spark, tables), limit, epsilon=epsilon)
    finally:
        points.unpersist()
    steps = len(history) - 1
    return spark.createDataFrame([(c, x, y, steps) for c, x, y in history[-1]],
                                 "cid bigint, cx double, cy double, steps int")


def nearest_centroid_predict(spark: SparkSession, tables: str) -> DataFrame:
    """(file_name, line_no, cid): each valid raw point line labelled with the
    nearest of the centroids trained by five steps on the typed points."""
    trained = _final_centroids(spark, tables, FIVE_STEPS)
    parsed = line_readers.read_points(load_table(spark, tables, "point_lines"))
    return assign_nearest(parsed, trained).select("file_name", "line_no", "cid")


def cluster_distance_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """(cid, n, p50, p90): spread of each start centroid's points."""
    assigned = assign_nearest(valid_xy(spark, tables), start_centroids(spark, tables), with_distance=True)
    return approx_distance_quantiles(assigned)


def kmeans_fit_unseeded(spark: SparkSession, tables: str, k: int = 100, seed: int = 1,
                        max_iter: int = 10_000) -> DataFrame:
    """(cid, cx, cy, n): k clusters fitted by Spark ML's k-means with
    k-means|| initialisation, which picks the starting centroids from the
    data in a few distributed passes. It goes on until the centroids settle,
    and fails if they do not within ``max_iter`` steps."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = valid_xy(spark, tables)
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    features = cached_points(features.select("features"))
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||").fit(features)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"the centroids did not settle within {max_iter} steps")
        sizes = list(model.summary.clusterSizes)
    finally:
        features.unpersist()
    rows = [(i, float(c[0]), float(c[1]), int(sizes[i])) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cid bigint, cx double, cy double, n bigint")


# ------------------------------------------------------------------- jobs


def kmeans_step_job(spark: SparkSession, lines_path: str, centroids_path: str, out_dir: str) -> DataFrame:
    """Parse raw point lines, run one step from the given centroids, write
    the new centroids as ``x,y`` lines under ``out_dir/centroids``. Invalid
    lines are quarantined under ``out_dir/lines``. Fails on an empty centroid
    table. Returns (cid, cx, cy)."""
    lines = line_readers.load_lines(spark, lines_path)
    start = collect_centroids(spark.read.parquet(centroids_path))
    points = line_readers.store_lines(line_readers.parse_points(lines), out_dir).select("x", "y")
    stats = lloyd_statistics(points, start)
    new = [(cid, cx, cy) for cid, cx, cy, _, _ in stats]
    result = centroids_frame(spark, new)
    write_centroid_lines(result, f"{out_dir}/centroids", style="plain")
    return result


def kmeans_step_partial_job(spark: SparkSession, points_path: str, centroids_path: str, out_dir: str) -> DataFrame:
    """One step through per-batch partial sums: write the partials under
    ``out_dir/partials``, merge them by adding sums and counts, and write the
    new centroids as ``x,y`` lines. Invalid point rows go to
    ``out_dir/rejects``. Returns (cid, cx, cy)."""
    raw = spark.read.parquet(points_path)
    point_rejects(raw).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    start = collect_centroids(spark.read.parquet(centroids_path))
    assigned = assign_nearest(valid_points(raw).select("batch_id", "x", "y"), start)
    cluster_partials(assigned, by=("batch_id",)).write.mode("overwrite").parquet(f"{out_dir}/partials")
    merged = merge_partials(spark.read.parquet(f"{out_dir}/partials"))
    rows = sorted((int(r["cid"]), float(r["cx"]), float(r["cy"])) for r in merged.collect())
    result = centroids_frame(spark, rows)
    write_centroid_lines(result, f"{out_dir}/centroids", style="plain")
    return result


def kmeans_five_steps_job(spark: SparkSession, points_path: str, centroids_path: str, out_dir: str,
                          steps: int = FIVE_STEPS) -> DataFrame:
    """Five steps over all valid points, read once and kept for every step;
    invalid rows go to ``out_dir/rejects`` and the final centroids to
    ``out_dir/centroids`` as ``(x,y)`` lines. Returns (cid, cx, cy)."""
    raw = spark.read.parquet(points_path)
    point_rejects(raw).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    points = cached_points(valid_points(raw).select("x", "y"))
    try:
        history, _ = run_steps(points, collect_centroids(spark.read.parquet(centroids_path)), steps)
    finally:
        points.unpersist()
    result = centroids_frame(spark, history[-1])
    write_centroid_lines(result, f"{out_dir}/centroids", style="tuple")
    return result


def kmeans_five_steps_text_job(spark: SparkSession, points_path: str, centroids_path: str, out_dir: str,
                               steps: int = FIVE_STEPS) -> DataFrame:
    """``kmeans_five_steps_job`` over plain text files of ``x,y`` lines for both the
    points and the starting centroids, whose order gives their cid. Invalid point
    lines are quarantined under ``out_dir/lines``; an invalid centroid line or an empty centroid
    file fails the job. Returns (cid, cx, cy)."""
    start = collect_centroids(line_readers.read_centroids(line_readers.read_text_lines(spark, centroids_path)), "cx", "cy")
    lines = line_readers.read_text_lines(spark, points_path)
    points = cached_points(line_readers.store_lines(line_readers.parse_points(lines), out_dir).select("x", "y"))
    try:
        history, _ = run_steps(points, start, steps)
    finally:
        points.unpersist()
    result = centroids_frame(spark, history[-1])
    write_centroid_lines(result, f"{out_dir}/centroids", style="tuple")
    return result


def kmeans_step_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``kmeans_step_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return kmeans_step_job(spark, table_path(tables, "point_lines"), table_path(tables, "start_centroids"),
                           new_run_dir(spark, "kmeans-step"))


def kmeans_step_partial_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``kmeans_step_partial_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return kmeans_step_partial_job(spark, table_path(tables, "points"), table_path(tables, "start_centroids"),
                                   new_run_dir(spark, "kmeans-step-partial"))


def kmeans_five_steps_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``kmeans_five_steps_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return kmeans_five_steps_job(spark, table_path(tables, "points"), table_path(tables, "start_centroids"),
                                 new_run_dir(spark, "kmeans-five-steps"))


# Expected-result SQL (DuckDB) used by the tests; tables are views named after
# the tables. Iterations are unrolled into one common table expression per
# step.
_VALID_POINTS = """valid AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, point_id, batch_id, x, y FROM points
  WHERE isfinite(x) AND isfinite(y)
)"""


def _assignment_sql(points: str, centroids: str) -> str:
    """Each row of ``points`` (rid, x, y) with its nearest centroid."""
    return f"""SELECT rid, x, y, cid, d, sq FROM (
    SELECT p.rid, p.x, p.y, c.cid,
           sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d,
           (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS sq,
           row_number() OVER (PARTITION BY p.rid ORDER BY
             sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cid) AS pick
    FROM {points} p CROSS JOIN {centroids} c) WHERE pick = 1"""


def kmeans_steps_sql(steps: int) -> str:
    """CTEs c0..c<steps> (cid, cx, cy) and a1..a<steps> (assignments)."""
    parts = [_VALID_POINTS, "c0 AS MATERIALIZED (SELECT cid, x AS cx, y AS cy FROM start_centroids)"]
    for s in range(1, steps + 1):
        parts.append(f"a{s} AS MATERIALIZED ({_assignment_sql('valid', f'c{s - 1}')})")
        parts.append(f"c{s} AS MATERIALIZED (SELECT cid, avg(x) AS cx, avg(y) AS cy FROM a{s} GROUP BY cid)")
    return "WITH " + ",\n".join(parts)


POINT_REJECTS_SQL = "SELECT * FROM points WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)"
POINT_DISTANCES_SQL = f"""WITH {_VALID_POINTS}
SELECT p.point_id, c.cid, sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance
FROM valid p CROSS JOIN start_centroids c"""
ASSIGN_NEAREST_SQL = kmeans_steps_sql(1) + "\nSELECT v.point_id, v.x, v.y, a1.cid FROM a1 JOIN valid v USING (rid)"
CLUSTER_SIZES_SQL = kmeans_steps_sql(1) + """
SELECT c.cid, coalesce(n, 0) AS n FROM start_centroids c
LEFT JOIN (SELECT cid, count(*) AS n FROM a1 GROUP BY cid) USING (cid)"""
KMEANS_STEP_SQL = kmeans_steps_sql(1) + "\nSELECT cid, cx, cy FROM c1"
CLUSTER_PARTIALS_SQL = kmeans_steps_sql(1) + """
SELECT v.batch_id, a1.cid, sum(a1.x) AS sum_x, sum(a1.y) AS sum_y, count(*) AS n
FROM a1 JOIN valid v USING (rid) GROUP BY v.batch_id, a1.cid"""
KMEANS_FIVE_STEPS_SQL = kmeans_steps_sql(5) + "\nSELECT cid, cx, cy FROM c5"
KMEANS_COST_PER_STEP_SQL = kmeans_steps_sql(5) + ",\n" + f"a6 AS MATERIALIZED ({_assignment_sql('valid', 'c5')})" + "\n" + \
    "\nUNION ALL\n".join(
        f"SELECT {s} AS step, (SELECT count(*) FROM c{s}) AS clusters, (SELECT sum(sq) FROM a{s + 1}) AS cost"
        for s in range(6))
KMEANS_REASSIGNMENTS_PER_STEP_SQL = kmeans_steps_sql(5) + ",\n" + \
    f"a0 AS MATERIALIZED ({_assignment_sql('valid', 'c0')}),\n" + \
    ",\n".join(f"b{s} AS MATERIALIZED ({_assignment_sql('valid', f'c{s}')})" for s in range(1, 6)) + "\n" + \
    "\nUNION ALL\n".join(
        f"SELECT {s} AS step, (SELECT count(*) FROM {'a0' if s == 1 else f'b{s - 1}'} p JOIN b{s} q USING (rid) "
        f"WHERE p.cid <> q.cid) AS moved" for s in range(1, 6))
NEAREST_CENTROID_PREDICT_SQL = kmeans_steps_sql(5) + f""",
lines AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, file_name, line_no, x, y FROM ({READ_POINTS_SQL})
), la AS MATERIALIZED ({_assignment_sql("lines", "c5")})
SELECT l.file_name, l.line_no, la.cid FROM la JOIN lines l USING (rid)"""
KMEANS_STEP_JOB_SQL = f"""WITH lines AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, x, y FROM ({READ_POINTS_SQL})
), c0 AS (SELECT cid, x AS cx, y AS cy FROM start_centroids),
a1 AS MATERIALIZED ({_assignment_sql("lines", "c0")})
SELECT cid, avg(x) AS cx, avg(y) AS cy FROM a1 GROUP BY cid"""
KMEANS_STEP_PARTIAL_JOB_SQL = KMEANS_STEP_SQL
KMEANS_FIVE_STEPS_JOB_SQL = KMEANS_FIVE_STEPS_SQL
