"""Convergence against unrolled SQL, and readers that number lines."""

import math

import pytest

from lodestar.plans import clustering
from lodestar.sources import lines as line_readers
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duck


def test_until_converged_matches_unrolled_steps(spark):
    path = tables_dir("sf0.01")
    got = clustering.kmeans_until_converged(spark, path).collect()
    steps = got[0]["steps"]
    assert all(r["steps"] == steps for r in got) and 1 <= steps <= 100
    con = duck(path)
    sql = clustering.kmeans_steps_sql(steps)
    assert_same_rows(spark.createDataFrame([(r["cid"], r["cx"], r["cy"]) for r in got], "cid bigint, cx double, cy double"),
                     con, sql + f"\nSELECT cid, cx, cy FROM c{steps}")
    before = dict((c, (x, y)) for c, x, y in con.execute(sql + f"\nSELECT cid, cx, cy FROM c{steps - 1}").fetchall())
    assert len(before) == len(got)
    assert all(math.hypot(r["cx"] - before[r["cid"]][0], r["cy"] - before[r["cid"]][1]) <= 1e-6 for r in got)


def test_centroids_numbered_in_file_order(spark):
    # Made-up centroid lines.
    lines = spark.createDataFrame([("b.txt", 1, "9,9"), ("a.txt", 2, "2,2"), ("a.txt", 1, "1,1")],
                                  "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in line_readers.read_centroids(lines).collect())
    assert got == [(0, 1.0, 1.0), (1, 2.0, 2.0), (2, 9.0, 9.0)]


def test_five_steps_from_text_files(spark, tmp_path):
    # Made-up files with all line ends, a byte-order mark at the start, and bad lines.
    points, centroids = tmp_path / "points", tmp_path / "centroids"
    points.mkdir(), centroids.mkdir()
    (points / "a.txt").write_bytes("\ufeff0,0\r\n1,0\r0,1\n \n\ufeff5,5\n".encode())
    (points / "b.txt").write_bytes(b"9,9,extra\r\n10,9\nn/a,1\n1e400,1")
    (centroids / "c.txt").write_bytes("\ufeff2,2\r\n8,8\r100,100\n".encode())
    got = clustering.kmeans_five_steps_text_job(spark, str(points), str(centroids), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [(0, 1 / 3, 1 / 3), (1, 9.5, 9.0)]
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "centroids")).collect()] == [f"({1 / 3},{1 / 3})", "(9.5,9.0)"]
    bad = {(r["file_name"][-5:], r["line_no"], r["line"]) for r in line_readers.quarantined_lines(spark, str(tmp_path / "out")).collect()}
    assert bad == {("a.txt", 4, " "), ("a.txt", 5, "\ufeff5,5"), ("b.txt", 3, "n/a,1"), ("b.txt", 4, "1e400,1")}

    (centroids / "c.txt").write_text("2,2\n8\n")
    with pytest.raises(Exception, match="no centroid in .*c.txt, line 2"):
        clustering.kmeans_five_steps_text_job(spark, str(points), str(centroids), str(tmp_path / "bad"))
    (centroids / "c.txt").write_text("")
    with pytest.raises(ValueError, match="empty"):
        clustering.kmeans_five_steps_text_job(spark, str(points), str(centroids), str(tmp_path / "none"))


def test_text_files_get_line_numbers(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    # Made-up text files of x,y lines.
    first = [f"{i},{i * 2}" for i in range(2000)]
    (folder / "one.txt").write_text("\n".join(first) + "\n")
    (folder / "two.txt").write_text("5,6\n\n7,8\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = line_readers.read_text_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["line"]
    assert by_file["one.txt"] == {i + 1: line for i, line in enumerate(first)}
    assert by_file["two.txt"] == {1: "5,6", 2: "", 3: "7,8"}
