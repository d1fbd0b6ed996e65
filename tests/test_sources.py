"""Tests for catalog tables, CSV loading and the shared folder. The malformed CSV lines are synthetic."""

from __future__ import annotations

import csv as python_csv
import gzip
import os
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcast.session import get_shared_folder, generate_unique_name
from rowcast.sources import catalog
from tests.support import assert_same_rows


def test_replace_table_supports_self_overwrite_and_schema_change(spark, namespace):
    table = f"{namespace}.numbers"
    catalog.replace_table(spark.range(5), table)
    assert_same_rows(
        catalog.replace_table(spark.table(table).filter("id < 2"), table).collect(),
        [(0,), (1,)],
    )
    catalog.replace_table(spark.table(table).select(F.lit("x").alias("text")), table)
    assert_same_rows(spark.table(table).collect(), [("x",), ("x",)])


def test_failed_write_preserves_existing_table_and_allows_retry(spark, namespace):
    table = f"{namespace}.numbers"
    catalog.replace_table(spark.range(5), table)
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(
            spark.range(9).select(
                F.expr("if(id < 8, id, raise_error('stopped')) AS id")
            ),
            table,
        )
    assert catalog.read_table(spark, table).count() == 5
    assert catalog.replace_table(spark.range(9), table).count() == 9


def test_table_recovers_from_crash_during_schema_change(spark, namespace):
    table = f"{namespace}.numbers"
    catalog.replace_table(spark.range(5), table)
    catalog.replace_view(
        spark, f"{namespace}.everything", f"SELECT * FROM {table}", [table]
    )
    catalog.replace_table(spark.range(2).toDF("other"), table)
    # Simulate a crash between dropping the old catalog entry and creating the new one, which leaves no entry.
    spark.sql(f"DROP TABLE {table}")
    assert_same_rows(
        catalog.read_table(spark, f"{namespace}.everything").select("other").collect(),
        [(0,), (1,)],
    )
    assert catalog.list_objects(spark, namespace) == {
        "everything": "view",
        "numbers": "table",
    }


def test_list_superseded_versions_excludes_only_current_version(spark, namespace):
    table = f"{namespace}.numbers"
    for num_rows in (1, 2, 3):
        catalog.replace_table(spark.range(num_rows), table)
    assert [
        spark.read.parquet(folder).count()
        for folder in catalog.list_superseded_versions(spark, table)
    ] == [1, 2]


def test_replace_table_rejects_managed_table(spark, namespace):
    spark.range(3).write.saveAsTable(f"{namespace}.managed")
    with pytest.raises(ValueError, match="managed"):
        catalog.replace_table(spark.range(1), f"{namespace}.managed")
    assert spark.table(f"{namespace}.managed").count() == 3


def test_view_reflects_replaced_table(spark, namespace):
    catalog.replace_table(spark.range(3), f"{namespace}.numbers")
    view = catalog.replace_view(
        spark, f"{namespace}.odd", f"SELECT * FROM {namespace}.numbers WHERE id % 2 = 1"
    )
    assert view.count() == 1
    catalog.replace_table(spark.range(10), f"{namespace}.numbers")
    assert spark.table(f"{namespace}.odd").count() == 5


def test_supports_special_characters_in_locations_and_relative_source_paths(
    spark, tmp_path, small
):
    namespace = generate_unique_name("odd_place")
    catalog.create_namespace(spark, namespace, str(tmp_path / "it's 100% here"))
    for num_rows in (2, 3):
        assert (
            catalog.replace_table(spark.range(num_rows), f"{namespace}.numbers").count()
            == num_rows
        )
    assert (tmp_path / "it's 100% here" / "numbers").is_dir()
    relative_path = os.path.relpath(f"{small}/credit_scenarios.parquet")
    registered_df = catalog.register_table(spark, f"{namespace}.source", relative_path)
    assert registered_df.count() == spark.read.parquet(relative_path).count()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert checkpoint_dirs == ["hdfs:///shared/"]
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def parse_reference_csv_line(line):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    if not re.fullmatch(",".join([field_pattern] * 3), line):
        return None
    return tuple(
        None if text in ("", "NA") else text for text in next(python_csv.reader([line]))
    )


TEXT_STRATEGY = st.lists(
    st.sampled_from([*"a,\" \\#'\t\x00\u00e9 \ufeff\uffff", "NA", "\U0001f600"]),
    max_size=4,
).map("".join)
CSV_FIELD_STRATEGY = TEXT_STRATEGY | TEXT_STRATEGY.map(
    lambda text: '"{}"'.format(text.replace('"', '""'))
)


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    header = "name,months,fee"
    lines = [
        header,
        " Ann , 12 ,1e1",
        "",
        "  ",
        '"Bo, ""B""",NA,""',
        "Cy,12 mo,1",
        'Di,1,"2',
        header,
    ]
    (folder / "north+1 100%.csv").write_text("\r\n".join(lines))
    (folder / "header_only.csv").write_text("name,months,fee\n")
    (folder / "packed.csv.gz").write_bytes(
        gzip.compress(b'"name","months","fee"\n#Ed,-1,.5\n#Ed,-1,.5\n')
    )
    return str(folder)
