"""Tests that a stage of loose (unpacked) files produces the same results as a packed stage."""

from datetime import datetime

import pytest
from pyspark.sql.readwriter import DataFrameReader

from smeltery.jobs import JOBS
from smeltery.plans.bronze.loading import bronze_table
from smeltery.sources.feeds import ORDERS_C, TRANSACTIONS
from smeltery.sources.stage import CSV, get_staged_files
from smeltery.storage.load_table import REJECTS
from smeltery.streaming.ingestion import get_flat_table
from tests.support import brute_force
from tests.support.compare import as_rows, assert_same_rows, run_job_sql, values
from tests.support.tables import write_loose_files, read_table


@pytest.fixture(scope="module")
def loose_folder(odd_folder, tmp_path_factory):
    files = [
        file
        for kind in ("xml", "csv", "json", "dialects")
        for file in read_table(odd_folder, f"landed_{kind}")
    ]
    return write_loose_files(tmp_path_factory.mktemp("loose"), files)


@pytest.mark.parametrize(
    "job",
    [
        "stage_manifest",
        "bronze_load_all",
        "bronze_xml_rescue",
        "load_continue_on_error",
        "load_json",
        "quarantine_bad_files",
        "files_to_star_schema",
    ],
)
def test_loose_and_packed_stages_produce_same_results(
    spark, odd_folder, loose_folder, job
):
    assert_same_rows(JOBS[job](spark, loose_folder), JOBS[job](spark, odd_folder))


def test_empty_stage_produces_empty_tables(spark, tmp_path):
    assert JOBS["files_to_star_schema"](spark, str(tmp_path)).isEmpty()


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr("smeltery.sources.stage.MAX_UNSPLIT_BYTES", 4096)
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    contents = {
        "big.csv": "".join(f"line {n}\r\n" if n % 7 else "\n" for n in range(5000)),
        "small.csv": "a\n\nb",
    }
    stage = write_loose_files(
        tmp_path,
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    lines = get_staged_files(spark, stage, CSV).lines()
    assert lines.rdd.getNumPartitions() > 5

    # Change the input split boundaries, as happens when the cluster is resized.
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    expected = [
        (name, *line)
        for name, text in contents.items()
        for line in brute_force.lines(text)
    ]
    assert sorted(values(lines, "file_name", "line_no", "line_text")) == expected


def test_load_named_files_matches_exact_names_and_skips_in_progress_uploads(
    spark, tmp_path
):
    names = ["Customer.csv", "Customer.CSV", "MyCustomer.csv", "_Customer.csv"]
    stage = write_loose_files(
        tmp_path, [{"file_name": name, "content": "header"} for name in names]
    )
    loaded = JOBS["load_named_files"](
        spark, stage, ["Customer.csv", "_Customer.csv", "absent.csv"]
    )
    assert values(loaded, "file_name") == [("Customer.csv",)]


@pytest.fixture
def lower_limits(configure, monkeypatch):
    """Return a helper that forces chunked reads of files over 40 bytes, as if too large for one column value."""

    def apply_limits():
        configure({"spark.sql.sources.binaryFile.maxLength": "40"})
        monkeypatch.setattr("smeltery.sources.xml.documents.PART_BYTES", 700)

    return apply_limits


@pytest.fixture(scope="module")
def recoverable_stage(odd_folder, tmp_path_factory):
    files = [
        file
        for kind in ("csv", "json")
        for file in read_table(odd_folder, f"landed_{kind}")
    ]
    files += filter(brute_force.usable_text, read_table(odd_folder, "landed_xml"))
    sale = '{"TransactionID": "T1", "Payment": {"Amount": 5}}'
    contents = [f"\ufeff{sale}\n{sale}\r"] * 2 + [f"{sale}\n{sale}\r\n\n\n"]
    files += [
        {"file_name": f"{index}.json", "content": text}
        for index, text in enumerate(contents)
    ]
    return write_loose_files(tmp_path_factory.mktemp("recoverable"), files)


@pytest.mark.parametrize(
    "job",
    [
        "silver_xml_flatten",
        "keep_record_tags",
        "xml_path_census",
        "load_json",
        "load_csv",
        "stage_manifest",
    ],
)
def test_chunked_reads_match_whole_file_reads(
    spark, recoverable_stage, lower_limits, job
):
    whole_file_rows = as_rows(JOBS[job](spark, recoverable_stage))
    lower_limits()
    assert_same_rows(JOBS[job](spark, recoverable_stage), whole_file_rows)


@pytest.mark.parametrize("charset", ["UTF-8", "UTF-16LE"])
def test_oversized_dialect_file_is_decoded(spark, lower_limits, tmp_path, charset):
    # In UTF-16, a line feed's byte sequence spans the boundary between the two characters of C2's name.
    content = "\ufeffheader\r\nC1;'Éva; Ng';eva@post.test\r\n\nC2;\u0a05\u4e00".encode(
        charset
    )
    stage = write_loose_files(
        tmp_path, [{"file_name": "Customer.dat", "content": content}]
    )
    lower_limits()
    df = JOBS["load_csv_dialects"](
        spark, stage, field_sep=";", quote_char="'", charset=charset
    )
    assert values(df, "customer_id", "customer_name") == [
        ("C1", "Éva; Ng"),
        ("C2", "\u0a05\u4e00"),
    ]


def test_whole_file_jobs_fail_on_oversized_file_without_committing(
    spark, lower_limits, warehouse, tmp_path
):
    stage = write_loose_files(
        tmp_path / "stage",
        [{"file_name": "large.xml", "content": f"<SalesData>{' ' * 100}<Entry>"}],
    )
    lower_limits()
    for job in (
        "bronze_transactions",
        "bronze_xml_rescue",
        "xml_repair_unclosed_tags",
        "pack_stage",
    ):
        with pytest.raises(Exception, match="large.xml is (malformed and )?too large"):
            JOBS[job](spark, stage, warehouse.root)
    assert not bronze_table(warehouse, TRANSACTIONS).exists()


def test_subfolders_are_loaded_and_hidden_files_are_only_listed(spark, tmp_path):
    files = [
        {"file_name": name, "content": "<SalesData/>"} for name in ("a.xml", "_b.xml")
    ]
    stage = write_loose_files(tmp_path / "odd [stage] 100%", files)
    for folder in ("2025", "day=1 +%20", ".upload"):
        write_loose_files(f"{stage}/{folder}", files[:1])
    loaded = [("2025/a.xml",), ("a.xml",), ("day=1 +%20/a.xml",)]
    assert values(JOBS["bronze_transactions"](spark, stage), "file_name") == loaded
    manifest = set(
        values(JOBS["stage_manifest"](spark, stage), "file_name", "feed", "copies")
    )
    assert manifest == {
        ("_b.xml", None, None),
        (".upload/a.xml", None, None),
        *((*n, "transactions", 3) for n in loaded),
    }


def test_stream_quarantines_empty_file(spark, warehouse, tmp_path):
    for name, content in (("a.xml", "<SalesData/>"), ("empty.xml", "")):
        stage = write_loose_files(
            tmp_path / "stage", [{"file_name": name, "content": content}]
        )
        JOBS["stream_xml_flatten"](spark, stage, warehouse.root)
    assert values(get_flat_table(warehouse).read(REJECTS), "file_name", "content") == [
        ("empty.xml", "")
    ]


def test_already_loaded_files_and_other_feeds_are_pruned_before_reading(
    spark, tmp_path
):
    arrivals = {"old_Order.csv": 1, "new_Order.csv": 2, "new_Payments.csv": 2}
    files = [
        {"file_name": name, "content": name, "landed_at": datetime(2025, 1, day)}
        for name, day in arrivals.items()
    ]
    staged = get_staged_files(spark, write_loose_files(tmp_path, files), CSV).ending_in(
        ORDERS_C.endings
    )
    new_files = staged.without(spark.sql("SELECT 'old_Order.csv' AS file_name")).whole()
    for name in ("old_Order.csv", "new_Payments.csv"):
        (tmp_path / name).unlink()
    assert values(new_files, "content") == [("new_Order.csv",)]


def test_loose_files_are_parsed_with_job_dialect_options(spark, tmp_path):
    content = "header\nC1;'Éva; Ng'".encode("ISO-8859-1")
    stage = write_loose_files(
        tmp_path, [{"file_name": "Customer.dat", "content": content}]
    )
    df = JOBS["load_csv_dialects"](
        spark, stage, field_sep=";", quote_char="'", charset="ISO-8859-1"
    )
    assert values(df, "customer_id", "customer_name") == [("C1", "Éva; Ng")]


def test_incremental_packing_writes_each_file_exactly_once(
    spark, odd_folder, loose_folder, tmp_path
):
    packed = str(tmp_path / "packed")
    JOBS["pack_stage"](
        spark,
        write_loose_files(tmp_path / "early", read_table(odd_folder, "landed_csv")[:9]),
        packed,
    )
    manifest = JOBS["pack_stage"](spark, loose_folder, packed)
    assert_same_rows(
        manifest, run_job_sql("stage_manifest", odd_folder), ignore=["feed", "copies"]
    )
    for table in ("landed_xml", "landed_csv", "landed_json", "landed_dialects"):
        dialect_columns = ["field_sep", "quote_char", "charset"]
        assert_same_rows(
            read_table(packed, table),
            read_table(odd_folder, table),
            ignore=dialect_columns,
        )


def test_file_with_unknown_suffix_is_listed_but_not_loaded(spark, tmp_path):
    stage = write_loose_files(
        tmp_path,
        [{"file_name": "Order.csv.bak", "content": ",".join(ORDERS_C.fields) + "\nO1"}],
    )
    assert values(JOBS["stage_manifest"](spark, stage), "file_name", "feed") == [
        ("Order.csv.bak", None)
    ]
    assert values(JOBS["csv_header_check"](spark, stage), "header_feed", "verdict") == [
        ("orders_c", "misnamed")
    ]
    assert JOBS["bronze_orders_c"](spark, stage).isEmpty()


@pytest.fixture
def crowd(monkeypatch):
    """Return a helper that simulates a stage with too many files and fails if the driver lists or indexes it."""
    original_load = DataFrameReader.load

    def force_distributed_listing(stage):
        def guarded_load(reader, paths, *args, **options):
            assert stage not in ([paths] if isinstance(paths, str) else paths)
            return original_load(reader, paths, *args, **options)

        monkeypatch.setattr("smeltery.sources.folder.MAX_INDEXED_FILES", 1)
        monkeypatch.setattr("smeltery.sources.mounted._BYTES_PER_BATCH", 30)
        monkeypatch.setattr(
            "smeltery.storage.filesystem.files_under",
            lambda *_: pytest.fail("listed in one piece"),
        )
        monkeypatch.setattr(DataFrameReader, "load", guarded_load)

    return force_distributed_listing


def test_stage_with_many_files_is_listed_and_packed_on_executors(
    spark, crowd, tmp_path
):
    files = [
        {
            "file_name": f"{n} +%20.csv",
            "content": "é" * n,
            "landed_at": datetime(2025, 1, 1),
        }
        for n in range(30)
    ]
    stage = write_loose_files(
        tmp_path / "odd [stage]",
        [*files, {"file_name": "_upload.csv", "content": "half"}],
    )
    write_loose_files(write_loose_files(f"{stage}/2025", []) + "/01", files[5:6])
    crowd(stage)
    JOBS["pack_stage"](spark, stage, str(tmp_path / "packed"))
    nested_file = files[5] | {"file_name": "2025/01/5 +%20.csv"}
    assert_same_rows(
        read_table(str(tmp_path / "packed"), "landed_csv"), [*files, nested_file]
    )


def test_large_files_are_still_split_with_distributed_listing(
    spark, crowd, lower_limits, tmp_path
):
    contents = {"big [1] +%20.csv": "line\r\n\n" * 20, "small.csv": "a\n\nb"}
    stage = write_loose_files(
        tmp_path,
        [{"file_name": name, "content": text} for name, text in contents.items()],
    )
    crowd(stage)
    lower_limits()
    expected = [
        (name, *line)
        for name, text in contents.items()
        for line in brute_force.lines(text)
    ]
    assert (
        sorted(
            values(
                get_staged_files(spark, stage, CSV).lines(),
                "file_name",
                "line_no",
                "line_text",
            )
        )
        == expected
    )


def test_hadoop_listing_matches_mounted_filesystem_listing(
    spark, loose_folder, monkeypatch
):
    mounted_manifest = as_rows(JOBS["stage_manifest"](spark, loose_folder))
    monkeypatch.setattr("smeltery.storage.filesystem.mounted_folder", lambda *_: None)
    assert_same_rows(JOBS["stage_manifest"](spark, loose_folder), mounted_manifest)
