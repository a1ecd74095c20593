from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyhouse.bronze import tables as bronze
from tallyhouse.bronze.text_landing import ingest_text_export
from tallyhouse.cli import main
from tallyhouse.session import CHECKPOINT_DIR, materialise
from tallyhouse.sources.store import TableStore
from tests.support import parse_utc, collect_by_key, data_dir, rows

NOW = datetime.now(UTC)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, store):
    original_df = store.replace("t", spark.range(3))
    store.replace("t", store.read("t").filter("id > 0"))
    assert rows(store.read("t")) == [(1,), (2,)]
    assert original_df.count() == 3
    assert [Path(version_dir).name for version_dir in store.superseded("t")] == [
        "v000001"
    ]


def test_update_rewrites_only_affected_buckets_and_refreshes_catalog(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), schema_prefix="bucketed")
    store.replace("gold/t", spark.range(500))
    for new_id in (500, 501):
        batch_df = spark.range(new_id, new_id + 1)
        files_before = set(store.read("gold/t").inputFiles())
        store.update("gold/t", "id", batch_df, batch_df.union)
    files_after = set(store.read("gold/t").inputFiles())
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == 1
        < len(files_after)
    )
    assert rows(spark.newSession().table("bucketed_gold.t"), "id") == rows(
        spark.range(502)
    )
    assert [Path(version_dir).name for version_dir in store.superseded("gold/t")] == [
        "v000001"
    ]


def test_failed_write_leaves_table_unchanged(spark, store):
    def fail_audit(written_df):
        raise ValueError("refused")

    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="refused"):
        store.replace("t", spark.range(2), audit=fail_audit)
    assert store.read("t").count() == 1
    assert store.replace("t", spark.range(3)).count() == store.read("t").count() == 3


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.replace("t", spark.range(0).selectExpr("id", "'x' AS part"), ["part"])
    assert store.read("t").dtypes == [("id", "bigint"), ("part", "string")]


def test_catalog_table_resolves_to_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), schema_prefix="shop")
    for row_count in (2, 0, 3):
        store.replace(
            "gold/sales",
            spark.range(row_count).selectExpr("id", "'x' AS part"),
            ["part"],
        )
        assert rows(spark.sql("SELECT count(part) FROM shop_gold.sales")) == [
            (row_count,)
        ]


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(5)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_malformed_csv_records_are_quarantined_with_raw_text(store, tmp_path):
    # The last two records are deliberately corrupted for the test.
    records = [
        "feedback_id,kind,c,d,e,f,g,stars,i,j,k,l,m,body",
        '1,CASE,,,,,,,,,,,," two\r\nlines, a ""quote"" and a \\ "',
        '2,CASE,,,,,,,,,,,,""',
        "3,CASE,,,,,,,,,,,,",
        "4,REVIEW,,,,,,five,,,,,," + "long " * 2000,
        "5,CASE",
    ]
    export_path = tmp_path / "feedback.csv"
    export_path.write_bytes("\n".join(records).encode())
    result = ingest_text_export(
        store, bronze.customer_feedback, str(export_path), "csv", NOW
    )
    expected_bodies = {1: ' two\r\nlines, a "quote" and a \\ ', 2: "", 3: None}
    assert collect_by_key(result.landed, "feedback_id", "body") == expected_bodies
    quarantined = rows(result.quarantined, "_raw_record", "_source_file")
    assert [text.rstrip("\n") for text, _ in quarantined] == records[-2:]
    assert all(file.endswith("feedback.csv") for _, file in quarantined)


def test_malformed_json_records_are_quarantined_with_raw_text(store, tmp_path):
    # All but the first record are deliberately corrupted for the test.
    records = [
        '{"order_id": 1}',
        '{"order_id": 2, "order_lines": [{"quantity": "x"}]}',
        "{broken",
    ]
    export_path = tmp_path / "orders.json"
    export_path.write_text("\n".join(records))
    result = ingest_text_export(store, bronze.ec_orders, str(export_path), "json", NOW)
    assert rows(result.landed, "order_id") == [(1,)]
    assert rows(result.quarantined, "_raw_record") == [
        (record,) for record in records[1:]
    ]


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda name: spark)
    main(["list"])
    assert "kpi_revenue_leakage" in capsys.readouterr().out
    main(
        [
            "run",
            "kpi_revenue_leakage",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_cli_forwards_supported_job_options_and_rejects_others(
    spark, capsys, monkeypatch
):
    def stub_job(spark, source_dir, database=None, **options):
        return spark.range(1).select(lit(f"{database.url} {options}"))

    monkeypatch.setattr("tallyhouse.cli.build_session", lambda name: spark)
    command = ["run", "transfer", "extracts"]
    jobs = {"transfer": stub_job}
    main([*command, "--database", "jdbc:example", "--schema-prefix", "shop"], jobs)
    assert "jdbc:example {'schema_prefix': 'shop'}" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main([*command, "--restart"], jobs)
    assert "transfer takes no --restart" in capsys.readouterr().err
