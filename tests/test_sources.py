"""Test file I/O, temporary views and stored tables."""

import datetime as dt
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from tallymill.operators.iteration import IterationCheckpointer
from tallymill.operators.summaries import sum_by
from tallymill.sources import files, folders, stored
from tallymill.sources.output import RunOutput, RejectedInputError, accepted
from tallymill.sources.views import create_inline_table, run_sql
from tests.support import (
    Stop,
    assert_rows_equal,
    create_df,
    settings,
    patch_to_fail_after,
    write_lines,
)

# Synthetic values that are easily corrupted in a round trip through a delimited file.
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    '"',
    'a"b',
    "a\tb,c",
    "\\",
    "\\N",
    "null",
    "#",
    "é𝐚",
    '{"rock": 1}',
]
STRINGS_WITH_LINE_BREAKS = [*EDGE_CASE_STRINGS, "a\nb", "a\r\nb", "\r", " "]
PAIR_SCHEMA = "a string, b string"


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_lines_preserves_content(spark, tmp_path, ending):
    lines = ["plain", "", " padded\t", "inner\rreturn", "é𝐚"]
    path = write_lines(tmp_path / "lines.txt", lines, ending)
    assert_rows_equal(
        files.read_lines(spark, path), [(line,) for line in lines], ordered=True
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_tsv_parses_externally_written_files(spark, tmp_path, ending):
    lines = [
        '1\t{"rock": 4, "paper": 6}',
        "x5\t",
        "3",
        "",
        '4\t"stray',
        '5\t"a ""b"" \\d"\tmore',
    ]
    expected = [
        (1, '{"rock": 4, "paper": 6}', None),
        (None, None, "bad_id: x5"),
        (3, None, None),
        (4, '"stray', None),
        (5, 'a "b" \\d', None),
    ]
    path = write_lines(tmp_path / "in.tsv", lines, ending)
    assert_rows_equal(files.read_tsv(spark, path, "id bigint, items string"), expected)


def test_tsv_round_trip_preserves_text_line_breaks_and_blank_rows(spark, tmp_path):
    values = [*STRINGS_WITH_LINE_BREAKS, '""', '"\\n"', "\ufeff"]
    data = [(a, b) for a in values for b in values]
    files.write_tsv(create_df(spark, data, PAIR_SCHEMA), str(tmp_path / "out"))
    assert_rows_equal(
        accepted(files.read_tsv(spark, str(tmp_path / "out"), PAIR_SCHEMA)), data
    )


def test_single_tsv_file_is_splittable(spark, tmp_path):
    path = write_lines(
        tmp_path / "in.tsv", (f'{n}\t"line\\nbreak"' for n in range(5000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = files.read_tsv(spark, path, PAIR_SCHEMA)
        assert df.rdd.getNumPartitions() > 5
        assert_rows_equal(df.groupBy("b").count(), [("line\nbreak", 5000)])


def test_csv_report_is_one_sorted_file(spark, tmp_path):
    files.write_csv(
        create_df(
            spark, zip(STRINGS_WITH_LINE_BREAKS, STRINGS_WITH_LINE_BREAKS), PAIR_SCHEMA
        ),
        str(tmp_path),
        ["a"],
    )
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().startswith('a,b\n,\n"",""\n')
    sorted_values = [None, *sorted(STRINGS_WITH_LINE_BREAKS[1:])]
    expected = [
        (position, value, value)
        for position, value in enumerate(sorted_values, start=1)
    ]
    assert_rows_equal(
        files.read_csv_report(spark, str(tmp_path), PAIR_SCHEMA), expected
    )


def test_large_csv_report_is_sorted_across_files(spark, tmp_path):
    files.write_csv(
        spark.range(1000).repartition(4), str(tmp_path), ["id"], single_file=False
    )
    written_lines = [
        line
        for file in sorted(tmp_path.glob("*.csv"))
        for line in file.read_text().split()[1:]
    ]
    assert written_lines == [str(number) for number in range(1000)]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first = folders.create_scratch_folder(spark)
    second = folders.create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(session)


def test_cleanup_deletes_only_scratch_folders(spark, tmp_path):
    with folders.scratch_scope():
        scoped_folder = folders.create_scratch_folder(spark)
    checkpointer = IterationCheckpointer()
    old_df = checkpointer.store(spark.range(3))
    old_files = old_df.inputFiles()
    new_df = checkpointer.store(old_df)
    folders.discard(spark, str(tmp_path))
    assert not any(folders.exists(spark, path) for path in [scoped_folder, *old_files])
    assert new_df.count() == 3 and tmp_path.exists()


def test_quarantine_raises_only_when_configured_and_rejects_exist(spark, tmp_path):
    rejects = create_df(spark, ["junk"], "line string")
    assert_rows_equal(
        RunOutput(spark, str(tmp_path)).quarantine(rejects, "lines"), [("junk",)]
    )
    strict_output = RunOutput(spark, str(tmp_path), fail_on_rejects=True)
    assert strict_output.quarantine(rejects.limit(0), "lines").isEmpty()
    with pytest.raises(RejectedInputError, match="junk"):
        strict_output.quarantine(rejects, "lines")


def test_views_are_replaced_unless_create_only(spark):
    def run_query(number, **options):
        tables = {"numbers": create_inline_table(spark, [(number,)], "value int")}
        return run_sql(
            spark, "SELECT VALUE + :more FROM numbers", tables, {"more": 10}, **options
        ).first()[0]

    assert (run_query(1, replace=False), run_query(2)) == (11, 12)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        run_query(3, replace=False)


DAILY_SCHEMA = "day date, total bigint"
MONDAY, TUESDAY, FRIDAY = (dt.date(2025, 3, day) for day in (3, 4, 7))
sum_by_day = partial(sum_by, keys=["day"])


def make_daily_table(spark, folder, combine=None):
    return stored.VersionedTable(
        spark, f"{folder}/daily", DAILY_SCHEMA, unix_date("day"), combine, True
    )


def add(table, load_id, *changes):
    table.merge(load_id, create_df(table.spark, changes, DAILY_SCHEMA), sum_by_day)


def test_merge_is_idempotent_and_rewrites_only_affected_days(spark, tmp_path):
    table = make_daily_table(spark, tmp_path)
    monday_df = create_df(spark, [(MONDAY, 0)], DAILY_SCHEMA)
    assert table.read().isEmpty()
    add(table, 0)
    add(table, 1, (MONDAY, 1), (TUESDAY, 1))
    (monday_file,) = table.read(near=monday_df).inputFiles()
    for _ in range(2):
        add(table, 2, (TUESDAY, 10), (FRIDAY, 10))
    add(table, 1, (MONDAY, 1), (TUESDAY, 1))
    add(table, 3)
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 11), (FRIDAY, 10)])
    assert table.read(near=monday_df).inputFiles() == [monday_file]
    assert len([*tmp_path.rglob("*.parquet")]) == 4


def test_merge_matches_null_keys(spark, tmp_path):
    table = make_daily_table(spark, tmp_path)
    add(table, 0, (None, 1))
    add(table, 1, (None, 2))
    assert_rows_equal(table.read(), [(None, 3)])


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_merge_recovers_from_crash_that_left_corrupt_files(spark, tmp_path, order):
    add(make_daily_table(spark, tmp_path), 0, (MONDAY, 1))
    with patch_to_fail_after(stored, "publish"), pytest.raises(Stop):
        add(make_daily_table(spark, tmp_path), 1, (MONDAY, 10), (TUESDAY, 10))
    for file in tmp_path.glob("daily/load-1-*/*/*.parquet"):
        file.write_bytes(b"cut off")
    assert_rows_equal(make_daily_table(spark, tmp_path).read(), [(MONDAY, 1)])
    assert len(make_daily_table(spark, tmp_path).unused_folders()) == 1
    for load_id in order:
        add(
            make_daily_table(spark, tmp_path),
            load_id,
            (MONDAY, 10**load_id),
            (TUESDAY, 10**load_id),
        )
    assert_rows_equal(
        make_daily_table(spark, tmp_path).read(), [(MONDAY, 111), (TUESDAY, 110)]
    )


@pytest.mark.parametrize("write", ["append", "merge", "replace"])
def test_task_failure_during_write_preserves_existing_rows(spark, tmp_path, write):
    table = stored.VersionedTable(spark, str(tmp_path), DAILY_SCHEMA)
    table.replace(0, create_df(spark, [(MONDAY, 1), (FRIDAY, 2)], DAILY_SCHEMA))
    failing_df = spark.range(3).selectExpr(
        "current_date() AS day", "if(id = 2, raise_error('lost'), id) AS total"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(1, failing_df, *[sum_by_day] * (write == "merge"))
    assert_rows_equal(table.read(), [(MONDAY, 1), (FRIDAY, 2)])


def test_compaction_drops_superseded_rows_from_appended_loads(spark, tmp_path):
    def get_daily_max(df):
        return df.groupBy("day").agg(F.max("total").alias("total"))

    table = stored.VersionedTable(
        spark, str(tmp_path), DAILY_SCHEMA, unix_date("day"), get_daily_max
    )
    for load_id in (0, 1, 1, *range(10), 0):
        table.append(
            load_id,
            create_df(
                spark,
                [(MONDAY, load_id), (MONDAY, 0), (TUESDAY, -load_id)],
                DAILY_SCHEMA,
            ),
        )
    assert_rows_equal(table.read(), [(MONDAY, 9), (TUESDAY, 0)])
    assert spark.read.parquet(f"{tmp_path}/load-*").count() == 6


def test_daily_append_table_loads_are_idempotent(spark, tmp_path):
    table = stored.DailyAppendTable(spark, f"{tmp_path}/log", DAILY_SCHEMA, "day")
    for load_id in (0, 1, 0):
        table.put(
            load_id,
            create_df(spark, [(MONDAY, load_id), (TUESDAY, load_id)], DAILY_SCHEMA),
        )
    assert_rows_equal(
        table.read(),
        [(day, load_id) for day in (MONDAY, TUESDAY) for load_id in (0, 1)],
    )
