"""Ledger writes are atomic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error

from strataledger.sources import ledger as ledger_module
from strataledger.sources.ledger import Ledger, LedgerError
from strataledger.sources.tables import NULL_PARTITION, Partitioning, Table
from tests.support import frame, collect_sorted_rows

NOTES = Table("notes", ("id",), {"id": "bigint", "note": "string"})
COPIES = Table("copies", ("id",), NOTES.columns)
PARTITIONED_NOTES = Table(
    "by_tens", ("id",), NOTES.columns, Partitioning("tens", "bigint", "id div 10")
)


@pytest.fixture
def notes(spark):
    return lambda *rows: frame(spark, "id bigint, note string", rows)


def reopen_ledger(ledger: Ledger) -> Ledger:
    return Ledger(ledger.spark, ledger.folder.path)


def test_unwritten_table_is_empty(ledger):
    assert ledger.read(NOTES).dtypes == list(NOTES.columns.items())
    assert ledger.read(NOTES).isEmpty()


def test_initial_load_plan_has_no_join(ledger, notes, capsys):
    notes((1, "a")).subtract(ledger.read(NOTES)).explain()
    assert "Join" not in capsys.readouterr().out


def test_insert_absent_is_idempotent(ledger, notes):
    assert ledger.insert_absent(NOTES, notes((1, "a"), (None, "no key"))) == 2
    version = ledger.version
    assert ledger.insert_absent(NOTES, notes((1, "b"), (None, "no key"))) == 0
    assert reopen_ledger(ledger).version == version
    assert ledger.superseded_folders() == []


@pytest.mark.parametrize("table", [NOTES, PARTITIONED_NOTES])
def test_upsert_updates_deletes_and_allows_reinserting_keys(ledger, notes, table):
    ledger.append(table, notes((1, "a"), (2, "b"), (30, "c")))
    ledger.upsert(
        table, notes((1, "A"), (2, None), (30, None), (40, "d")), "note IS NULL"
    )
    ledger.append(table, notes((2, "again")))
    assert collect_sorted_rows(reopen_ledger(ledger).read(table)) == [
        (1, "A"),
        (2, "again"),
        (40, "d"),
    ]


def test_repeated_upserts_rewrite_only_affected_partition(ledger, notes):
    unchanged_rows = [(key, "kept") for key in range(1, 40)]
    ledger.append(PARTITIONED_NOTES, notes((0, "first"), *unchanged_rows))
    _, *unchanged_folders = ledger.folders(PARTITIONED_NOTES)
    for i in range(1, 21):
        ledger.upsert(PARTITIONED_NOTES, notes((0, str(i))))
    assert collect_sorted_rows(ledger.read(PARTITIONED_NOTES)) == [
        (0, "20"),
        *unchanged_rows,
    ]
    assert ledger.folders(PARTITIONED_NOTES)[1:] == unchanged_folders
    assert len(ledger.superseded_folders()) == 20


def test_append_compacts_partition_over_folder_limit(ledger, notes, monkeypatch):
    monkeypatch.setattr(ledger_module, "MAX_FOLDERS", 2)
    for key in range(3):
        ledger.append(NOTES, notes((key, "a")))
    assert len(ledger.folders(NOTES)) == 1 and ledger.read(NOTES).count() == 3


@pytest.mark.parametrize("rewrite", [False, True])
def test_update_modifies_only_matching_rows(ledger, notes, rewrite):
    def uppercase_notes(df):
        return df.selectExpr(
            "id", "upper(note) AS note", "note != upper(note) AS changed"
        )

    ledger.append(NOTES, notes((1, "a"), (2, "B"), (3, "x"), (4, None)))
    assert ledger.update(NOTES, uppercase_notes, "note != 'x'", rewrite=rewrite) == 1
    assert collect_sorted_rows(ledger.read(NOTES)) == [
        (1, "A"),
        (2, "B"),
        (3, "x"),
        (4, None),
    ]


def test_read_prunes_partitions(ledger, notes, capsys):
    ledger.append(
        PARTITIONED_NOTES, notes((None, "none"), (1, "a"), (15, "b"), (29, "c"))
    )
    pruned_df = ledger.read(PARTITIONED_NOTES, ["1", "7", NULL_PARTITION])
    pruned_df.explain(mode="formatted")
    assert "PartitionFilters" in capsys.readouterr().out
    assert (
        collect_sorted_rows(pruned_df) == [(None, "none"), (15, "b")]
        and len(pruned_df.inputFiles()) == 2
    )
    assert ledger.read(PARTITIONED_NOTES, []).isEmpty()


def test_failed_transaction_rolls_back(ledger, notes):
    ledger.append(NOTES, notes((1, "a")))
    with pytest.raises(Exception, match="stopped"), ledger.transaction():
        ledger.replace(NOTES, notes((2, "b")))
        assert collect_sorted_rows(ledger.read(NOTES)) == [(2, "b")]
        assert collect_sorted_rows(reopen_ledger(ledger).read(NOTES)) == [(1, "a")]
        ledger.append(
            COPIES, ledger.read(NOTES).withColumn("note", raise_error("stopped"))
        )
    for instance in (ledger, reopen_ledger(ledger)):
        assert collect_sorted_rows(instance.read(NOTES)) == [(1, "a")]
        assert instance.is_empty(COPIES)
    assert ledger.superseded_folders() == []


def test_concurrent_write_conflict_rejects_later_commit(ledger, notes):
    with pytest.raises(LedgerError, match="Another job"), ledger.transaction():
        ledger.append(NOTES, notes((1, "slow")))
        reopen_ledger(ledger).append(NOTES, notes((1, "fast")))
    assert collect_sorted_rows(reopen_ledger(ledger).read(NOTES)) == [(1, "fast")]
    assert reopen_ledger(ledger).superseded_folders() == []


def test_initial_table_is_persisted_on_first_write(spark, tmp_path, notes):
    ledger = Ledger(spark, str(tmp_path), {NOTES: notes((1, "a"))})
    ledger.insert_absent(NOTES, notes((1, "x"), (2, "b")))
    assert collect_sorted_rows(reopen_ledger(ledger).read(NOTES)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_superseded_folders_include_orphaned_writes_but_not_unrelated_files(
    ledger, notes
):
    orphaned_folder = ledger.folder.path_of("notes/write=id-" + "0" * 32)
    for folder in (orphaned_folder, ledger.folder.path_of("my_report")):
        notes((1, "a")).write.parquet(folder)
    assert reopen_ledger(ledger).read(NOTES).isEmpty()
    assert reopen_ledger(ledger).superseded_folders() == [orphaned_folder]
