import math
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from likeminded import workspace
from likeminded.plans import evaluation
from likeminded.sources import csv_files, files, store
from tests.odd_tables import write_tables
from tests.support import assert_rows, table

COUNTS_SCHEMA = "key STRING, n BIGINT"


@pytest.fixture
def base(tmp_path):
    ratings = "userId,movieId,rating,timestamp\r\n5000000001,2,3.5,\r\n"
    (tmp_path / "ratings.csv").write_text(ratings)
    movies = 'movieId,title,genres\n2,"Say ""Hi"", Zoé (2004)",Comedy\n'
    (tmp_path / "movies.csv").write_text(movies, encoding="utf-8-sig")
    return tmp_path


def test_load_dataset_reads_csv_files(spark, base):
    ratings, movies = csv_files.load_dataset(spark, str(base))
    assert_rows(ratings, [(5_000_000_001, 2, 3.5, None)])
    assert_rows(movies, [(2, 'Say "Hi", Zoé (2004)', "Comedy")])


def test_nan_parsing_is_case_insensitive(spark, base):
    lines = "".join(f"1,2,{text},4\n" for text in ("NaN", "nan", "-inf", ""))
    (base / "ratings.csv").write_text(f"userId,movieId,rating,timestamp\n{lines}")
    ratings = csv_files.load_dataset(spark, str(base)).ratings
    assert_rows(
        ratings.select("rating"), [(math.nan,), (math.nan,), (-math.inf,), (None,)]
    )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n")
    with pytest.raises(csv_files.InputError, match="Missing input: .*movies.csv"):
        csv_files.load_dataset(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_files.read_csv(spark, str(tmp_path / "tags.csv"))


# Synthetic malformed inputs: duplicate column, empty file, HTML error page and non-numeric rating.
@pytest.mark.parametrize(
    "text",
    [
        "movieId,userId,rating,userId\n1,2,3,4\n",
        "",
        "<html>Not found</html>\n",
        "userId,movieId,rating,timestamp\n1,2,three,4\n",
    ],
)
def test_unreadable_input_error_includes_file_name(spark, base, text):
    (base / "ratings.csv").write_text(text)
    with pytest.raises(csv_files.InputError, match="Unreadable input: .*ratings.csv"):
        csv_files.load_dataset(spark, str(base))


def test_columns_are_resolved_by_header_name(spark, base):
    (base / "ratings.csv").write_text(
        'note,"rating",movieId,,userId\n"a, ""b""",3.5,2,x,1\n'
    )
    assert_rows(csv_files.load_dataset(spark, str(base)).ratings, [(1, 2, 3.5, None)])


def test_missing_column_error_includes_column_name(spark, base):
    (base / "ratings.csv").write_text("userId,rating,timestamp\n1,3.5,4\n")
    with pytest.raises(csv_files.InputError, match="ratings.csv .* movieId"):
        csv_files.load_ratings(spark, str(base / "ratings.csv"))


def test_mismatched_headers_in_a_directory_raise_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("userId,movieId,rating\n1,2,3\n1,3,3\n")
    (tmp_path / "b.csv").write_text("movieId,userId,rating\n2,1,3\n")
    with pytest.raises(Exception, match="header"):
        csv_files.load_ratings(spark, str(tmp_path)).collect()


def test_schema_inference_keeps_strings_when_numeric_cast_is_lossy(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text(f"a,b,c,d,e,f\n007,+1,1e3,{'9' * 20},true,\n1984,2,2,2,false,\n")
    expected = [
        ("007", "+1", "1e3", "9" * 20, True, None),
        ("1984", "2", "2", "2", False, None),
    ]
    assert_rows(csv_files.read_csv(spark, str(path)), expected)


@pytest.mark.parametrize("tags", [("007", "1984"), ("2", "2.50")])
def test_numeric_looking_tags_round_trip_as_strings(spark, tmp_path, tags):
    rows = [(1, 2, tag, None) for tag in tags]
    loaded = evaluation.read_csv(spark, write_tables(tmp_path, movie_tags=rows))
    assert [dtype for _, dtype in loaded.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "bigint",
    ]
    assert_rows(loaded, rows)


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("id,avg.score,note\n" + "1,2,3\n" * 5000 + "2,2.5,x\n")
    inferred = csv_files.read_csv(spark, str(path))
    assert inferred.dtypes == [
        ("id", "bigint"),
        ("avg.score", "double"),
        ("note", "string"),
    ]


def test_explicit_schema_preserves_leading_zeros(spark, tmp_path):
    path = tmp_path / "links.csv"
    path.write_text("movieId,imdbId\n1,0000007\n")
    links = csv_files.read_csv(spark, str(path), "movieId BIGINT, imdbId STRING")
    assert_rows(links, [(1, "0000007")])


def test_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    snapshot = store.overwrite_table(
        table(spark, [("a", 1)], COUNTS_SCHEMA), str(tmp_path)
    )
    store.overwrite_table(snapshot.selectExpr("key", "n + 1 AS n"), str(tmp_path))
    assert_rows(snapshot, [("a", 1)])
    assert_rows(store.Table(spark, str(tmp_path)).read(), [("a", 2)])


def test_incomplete_commit_is_ignored(spark, tmp_path):
    counts = store.Table(spark, str(tmp_path), COUNTS_SCHEMA)
    incomplete_commit = tmp_path / "commit=0000000001-added-first"
    incomplete_commit.mkdir()
    (incomplete_commit / "part-0.parquet").write_text("cut off")
    assert_rows(counts.read(), [])
    counts.append(table(spark, [("a", 1)], COUNTS_SCHEMA), "first")
    assert_rows(counts.read(), [("a", 1)])


def test_append_is_idempotent_per_label_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_UNFOLDED_COMMITS", 2)
    counts = store.Table(spark, str(tmp_path), COUNTS_SCHEMA, store.sum_by_key("key"))
    for label in ("x", "y", "y", "z", "x", "w"):
        counts.append(table(spark, [("all", 1), (label, 1)], COUNTS_SCHEMA), label)
    assert_rows(counts.read(), [("all", 4), ("w", 1), ("x", 1), ("y", 1), ("z", 1)])
    assert len(list(tmp_path.glob("*-whole-*"))) == 1


def test_keep_latest_by_key_upserts_rows(spark, tmp_path):
    counts = store.Table(
        spark, str(tmp_path), COUNTS_SCHEMA, store.keep_latest_by_key("key")
    )
    counts.replace(table(spark, [("a", 5), ("b", 5)], COUNTS_SCHEMA))
    counts.append(table(spark, [("a", 1), ("c", 1)], COUNTS_SCHEMA))
    assert_rows(counts.read(), [("a", 1), ("b", 5), ("c", 1)])


def test_scratch_scope_deletes_only_files_written_inside_it(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_files = workspace.materialize(spark.range(3)).inputFiles()
        assert all(
            workspace.get_shared_folder(spark).split("/")[-1] in path
            for path in scoped_files
        )
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3


def test_process_exit_deletes_scratch_files_and_keeps_outputs(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from likeminded import workspace
settings = {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.ui.enabled": "false"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
workspace.materialize(spark.range(3)).write.parquet(workspace.output_folder(spark, None))
spark.stop()"""
    (tmp_path / "other.parquet").write_text("someone else's")
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
    remaining = {
        path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("*.parquet")
    }
    assert {name.rpartition("-")[2] for name in remaining} == {
        "outputs",
        "other.parquet",
    }


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(spark, monkeypatch, master):
    monkeypatch.setattr(workspace, "CHECKPOINT_DIR", "spark.checkpoint.dir.unset")
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
