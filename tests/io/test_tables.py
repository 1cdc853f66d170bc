from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from sedge import storage
from sedge.sinks.files import create_file
from sedge.sinks.keyed_table import KeyedTable
from sedge.sources.tables import table_path
from sedge.workspace import SchemaMismatchError, Workspace
from tests.support.compare import assert_rows_equal
from tests.support.frames import make_df


def test_schema_change_requires_replace_schema(spark, workspace):
    workspace.save(make_df(spark, "a int", [(1,)]), "layout")
    with pytest.raises(SchemaMismatchError):
        workspace.save(make_df(spark, "a string", [("x",)]), "layout")
    assert_rows_equal(workspace.table("layout"), [(1,)])
    assert_rows_equal(
        workspace.save(
            make_df(spark, "a string", [("x",)]), "layout", replace_schema=True
        ),
        [("x",)],
    )


def test_failed_save_preserves_previous_version_across_sessions(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "guarded")
    for i in range(4):
        workspace.save(spark.range(i, i + 1), "numbers")
    with pytest.raises(SparkRuntimeException):
        workspace.save(
            spark.range(9).selectExpr("if(id < 8, 'a', raise_error('stop')) AS other"),
            "numbers",
            True,
        )
    assert_rows_equal(spark.table("guarded.numbers"), [(3,)])
    spark.sql("DROP TABLE guarded.numbers")
    assert_rows_equal(
        Workspace(spark, str(tmp_path), "guarded").table("numbers"), [(3,)]
    )
    assert len(list((tmp_path / "guarded.db" / "numbers").iterdir())) == 2


def test_dropped_orc_table_is_reregistered_from_data_files(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "in_orc", "orc")
    workspace.save(spark.range(2), "numbers")
    spark.sql("DROP TABLE in_orc.numbers")
    assert_rows_equal(workspace.table("numbers"), [(0,), (1,)])
    assert list(tmp_path.glob("in_orc.db/numbers/*/*.orc"))


def test_overwriting_attached_table_preserves_raw_files(handmade_root, workspace):
    raw_path = Path(table_path(handmade_root, "roads"))
    original_bytes = raw_path.read_bytes()
    for _ in range(2):
        assert not workspace.attach(handmade_root, "roads").isEmpty()
    assert_rows_equal(
        workspace.save(workspace.spark.range(1), "roads", replace_schema=True), [(0,)]
    )
    assert raw_path.read_bytes() == original_bytes


def test_rejects_sql_injection_and_path_traversal_in_names(spark, workspace, tmp_path):
    with pytest.raises(ValueError, match="not a plain"):
        Workspace(spark, str(tmp_path), "a; DROP SCHEMA b")
    with pytest.raises(ValueError, match="not a plain"):
        workspace.save(spark.range(1), "../elsewhere")
    with pytest.raises(ValueError, match="outside"), create_file(
        workspace.folder, "a/../../elsewhere"
    ):
        pass


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table, expected = (
        KeyedTable(
            spark, str(tmp_path), "key int, value string", ["key"], compact_after=2
        ),
        {},
    )
    previous_rows = table.read().collect()
    assert not previous_rows
    for version in range(5):
        changes = [
            (version, "new", False),
            (None, f"v{version}", False),
            (version - 2, None, version % 2 == 0),
        ]
        table.commit(make_df(spark, "key int, value string, deleted boolean", changes))
        expected |= {key: (value, deleted) for key, value, deleted in changes}
        assert_rows_equal(
            table.read(),
            [(key, value) for key, (value, deleted) in expected.items() if not deleted],
        )
        assert_rows_equal(table.read(before=version), previous_rows)
        previous_rows = table.read().collect()


def test_compaction_preserves_base_snapshot_and_removes_superseded_commits(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, value string",
            ["id"],
            3,
            partition="id div 5000",
        )

    open_table().commit(
        spark.range(20_000).selectExpr("id", "md5(string(id)) AS value")
    )
    table = open_table()
    for key in range(7):
        table.commit(
            spark.range(key, key + 1).selectExpr(
                "id", "'edited' AS value", "id = 0 AS deleted"
            )
        )
    commit_dirs = sorted(path.name for path in tmp_path.iterdir())
    assert commit_dirs[0] == "0000000000-from-0" and len(commit_dirs) <= 4
    assert table.read().selectExpr(
        "count(*)", "count_if(value = 'edited')"
    ).first() == (19_999, 6)

    # Corrupt all other partitions so that the lookup can only succeed with partition pruning.
    for path in tmp_path.glob("*/part=[123]/*.parquet"):
        path.write_bytes(b"spoilt for the test")
    assert_rows_equal(table.read(among=spark.range(2)), [(1, "edited")])


def test_failed_or_replayed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.commit(spark.range(1).selectExpr("id", "'first' AS value"))
    table.commit(spark.range(1).selectExpr("id", "'replayed' AS value"), version=0)
    with pytest.raises(SparkRuntimeException):
        table.commit(
            spark.range(4).selectExpr(
                "id", "if(id < 3, 'half', raise_error('stopped')) AS value"
            )
        )
    assert_rows_equal(table.read(), [(0, "first")])

    table.commit(spark.range(1, 2).selectExpr("id", "'second' AS value"))
    assert_rows_equal(table.read(), [(0, "first"), (1, "second")])
