"""Test that inbox files are listed and read on the executors and all appear in the manifest."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from samplelink import jobs
from samplelink.sources import csv_records, file_tasks, tables
from samplelink.sources.listing import content_digest, list_files
from samplelink.sources.tables import FolderSource, InboxSource, pinned, read_table
from tests.comparing import assert_same_rows
from tests.tables import write_tables
from tests.test_csv_splits import MAX_PARTITION_BYTES_KEY, decoded
from tests.test_raw_workflow import CAPTURES, write_inbox_files, make_vial_csv

FILES = {
    "lab_2010_top.csv": (make_vial_csv("A1"), "ready"),
    "a/b/c/d/lab_2010 déjà [2].csv": (make_vial_csv("B1"), "ready"),
    "a/lab_2010_empty.csv": (b"", "empty"),
    "a/_upload/lab_2010_partial.csv": (make_vial_csv("C1"), "hidden"),
    "a/b/.lab_2010.csv": (make_vial_csv("D1"), "hidden"),
    "lab_2010.csv._COPYING_": (b"Grid", "hidden"),
}
MANIFEST = [
    (name, len(content), 1_000, status) for name, (content, status) in FILES.items()
]


@pytest.fixture
def inbox(tmp_path):
    return write_inbox_files(
        tmp_path / "inbox", {name: content for name, (content, _) in FILES.items()}
    )


def test_manifest_includes_hidden_files_empty_files_and_broken_symlinks(spark, inbox):
    os.symlink("nowhere", f"{inbox.path}/a/broken.csv")
    os.mkdir(f"{inbox.path}/vacant")
    manifest_df = list_files(spark, inbox.path).drop("file_id")
    assert_same_rows(manifest_df, [*MANIFEST, ("a/broken.csv", None, None, "missing")])
    assert jobs.ingest_file_set(spark, InboxSource(f"{inbox.path}/vacant")).isEmpty()
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{inbox.path}/absent")


def test_symlinks_are_followed_unless_cyclic(spark, inbox, tmp_path):
    external_inbox = write_inbox_files(tmp_path / "outside", {"late.csv": b"Vial"})
    symlinks = {
        "a/b/up": "..",
        "itself": "itself",
        "lab": external_inbox.path,
        "lab/back": inbox.path,
    }
    for name, target in symlinks.items():
        os.symlink(target, f"{inbox.path}/{name}")
    cyclic_entries = [
        (name, None, None, "missing") for name in ("a/b/up", "itself", "lab/back")
    ]
    manifest_df = list_files(spark, inbox.path).drop("file_id")
    assert_same_rows(
        manifest_df, [*MANIFEST, *cyclic_entries, ("lab/late.csv", 4, 1_000, "ready")]
    )


@pytest.fixture
def calls(spark, monkeypatch):
    """Record the type code of each Py4J command sent to the JVM; ``c`` is a method call."""
    client = spark.sparkContext._gateway._gateway_client
    command_types = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        command_types.append(command[0])
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    return command_types


def test_driver_jvm_calls_do_not_grow_with_file_count(spark, tmp_path, calls):
    def count_jvm_calls(n_files):
        files = {f"{n % 40}/{n}.csv": b"Vial" for n in range(n_files)}
        inbox = write_inbox_files(tmp_path / f"{n_files}.csv", files)
        calls.clear()
        assert (
            read_table(spark, inbox, "lab_files").dropna(subset="content").count()
            == n_files
        )
        inbox.fingerprint(spark, "lab_files")
        FolderSource(str(tmp_path), "csv").fingerprint(spark, str(n_files))
        return calls.count("c")

    baseline_calls = count_jvm_calls(10)
    assert 0 < count_jvm_calls(3_000) <= baseline_calls + 20


def test_driver_jvm_calls_do_not_grow_with_split_file_count(
    spark, tmp_path, monkeypatch, calls
):
    monkeypatch.setattr(csv_records, "MAX_WHOLE_BYTES", 100)

    def count_jvm_calls(n_files):
        files = {f"{n}.csv": b"a\n" + b'"two\nlines"\n' * 29 for n in range(n_files)}
        inbox = write_inbox_files(tmp_path / str(n_files), files)
        calls.clear()
        assert decoded(spark, inbox).count() == 30 * n_files
        return calls.count("c")

    baseline_calls = count_jvm_calls(3)
    assert 0 < count_jvm_calls(200) <= baseline_calls + 20


def test_hadoop_only_filesystem_matches_local_filesystem(spark, inbox):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.labs.link./inbox", f"file://{inbox.path}")
    viewfs_inbox = InboxSource("viewfs://labs/inbox")
    assert_same_rows(viewfs_inbox.manifest(spark).drop("file_id"), MANIFEST)
    columns = ["file_name", "received_at", "content"]
    assert_same_rows(
        *(
            read_table(spark, source, "lab_files")[columns]
            for source in (viewfs_inbox, inbox)
        )
    )


def test_listing_with_file_sizes_needs_no_extra_requests(inbox, monkeypatch):
    filesystem = SubTreeFileSystem(os.path.dirname(inbox.path), LocalFileSystem())
    monkeypatch.setattr(file_tasks, "open_root", lambda root: (filesystem, "inbox"))
    folder_batches = [pa.record_batch({"file_name": ["a/", "gone/"]})]
    expected = [
        ("a/b/", None, None, True),
        ("a/_upload/", None, None, True),
        ("a/lab_2010_empty.csv", 0, 1_000, False),
    ]
    assert_same_rows(
        pa.Table.from_batches(file_tasks.list_folders("", folder_batches)), expected
    )


def test_only_selected_files_are_opened(spark, inbox):
    source = pinned(inbox)
    source.manifest(spark)
    # Replace the file with a directory so that opening it would fail the job.
    os.remove(f"{inbox.path}/lab_2010_top.csv")
    os.mkdir(f"{inbox.path}/lab_2010_top.csv")
    loaded_df = jobs.ingest_file_set(spark, source, name_part="déjà")
    assert_same_rows(loaded_df.select("vial_id"), [("B1",)])
    assert read_table(spark, source, "lab_files").drop(
        "content"
    ).distinct().count() == len(FILES)


@pytest.mark.parametrize("n_vials", [1, 200], ids=["small", "large"])
def test_files_changed_after_listing_are_quarantined(
    spark, settings, tmp_path, n_vials
):
    settings({MAX_PARTITION_BYTES_KEY: "2k"})
    files = {
        f"2010_{name}.csv": make_vial_csv(*[name] * n_vials)
        for name in ("kept", "new", "gone")
    }
    source = pinned(write_inbox_files(tmp_path / "inbox", files))
    source.manifest(spark)
    write_inbox_files(
        tmp_path / "inbox",
        {"2010_new.csv": make_vial_csv(*["NEW"] * n_vials)},
        second=2,
    )
    os.remove(tmp_path / "inbox" / "2010_gone.csv")
    loaded_df = jobs.ingest_file_set(spark, source, tmp_path).select("vial_id")
    assert_same_rows(loaded_df, [("kept",)] * n_vials)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/file_set").select(
        "file_name", "reason"
    )
    assert_same_rows(
        quarantine_df, [("2010_new.csv", "no_content"), ("2010_gone.csv", "no_content")]
    )
    files_df = read_table(spark, source, "lab_files")
    expected_digests = [sha256(files["2010_kept.csv"]).hexdigest(), None, None]
    assert_same_rows(files_df.select(content_digest(files_df)), zip(expected_digests))


def test_large_file_modified_during_read_raises(spark, settings, tmp_path):
    settings({MAX_PARTITION_BYTES_KEY: "2k"})
    records_df = decoded(
        spark,
        write_inbox_files(tmp_path / "inbox", {"a.csv": b"a\n" + b"old\n" * 1_000}),
    )
    write_inbox_files(
        tmp_path / "inbox", {"a.csv": b"a\n" + b"n\nw\n" * 1_000}, second=2
    )
    with pytest.raises(Exception, match="changed while it was being read"):
        records_df.collect()


def test_large_files_are_audited_and_streamed_without_materializing_content(
    spark, settings, tmp_path
):
    settings({MAX_PARTITION_BYTES_KEY: "4k"})
    content_a = make_vial_csv(*["A"] * 400)
    content_b = make_vial_csv(*["B"] * 400)
    files = {
        "2010_a.csv": content_a,
        "2010_copy.txt": content_a,
        "2010_b.csv": content_b,
    }
    inbox = write_inbox_files(tmp_path / "inbox", files)
    files_df = read_table(spark, inbox, "lab_files")
    assert_same_rows(
        files_df.select("file_name", "content", content_digest(files_df)),
        [(name, None, sha256(content).hexdigest()) for name, content in files.items()],
    )
    audit_by_name = {
        row.file_name: row for row in jobs.lab_file_audit(spark, inbox).collect()
    }
    assert [audit_by_name[name].data_rows for name in files] == [400, None, 400]
    first_copy_ids = [audit_by_name[name].first_copy_id for name in files]
    assert first_copy_ids[0] == first_copy_ids[1] != first_copy_ids[2]
    streamed_df = jobs.stream_lab_file_intake(spark, inbox, tmp_path / "out")
    assert_same_rows(streamed_df.groupBy("vial_id").count(), [("A", 400), ("B", 400)])


def test_job_lists_inbox_once_and_writes_manifest(spark, inbox, tmp_path, monkeypatch):
    listing_calls = []
    monkeypatch.setattr(
        tables,
        "list_files",
        lambda *args: listing_calls.append(args) or list_files(*args),
    )
    captures_source = write_tables(
        tmp_path / "tables", captures=CAPTURES, captures_2012=[]
    )
    source = {
        "captures": captures_source,
        "captures_2012": captures_source,
        "lab_files": inbox,
    }
    final_df = jobs.vials_final_from_files(spark, source, tmp_path / "out")
    assert_same_rows(final_df.select("vial_id"), zip(["P1234", "A1"]))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/manifest").drop("file_id"), MANIFEST
    )
    assert len(listing_calls) == 1
