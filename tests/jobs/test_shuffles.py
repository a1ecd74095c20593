"""Tests for shuffle size, output size and data skew in warehouse loads."""

import re

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.gold import dimensions, links, members, sales_facts
from tallyhouse.gold.inventory_facts import fact_inventory_transaction
from tallyhouse.gold.star import MODEL_FACTS
from tallyhouse.job_index import JOBS
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.profiles import profile_columns
from tallyhouse.operators.set_similarity import link_similar_sets
from tallyhouse.operators.temporal_joins import point_in_time_join
from tallyhouse.plans.warehouse import MONTH_PARTITION, Warehouse
from tallyhouse.sources.store import TableStore
from tests.support import CODES, parse_utc, rows, settings, write_extracts

GATHER_LIMIT = "tallyhouse.plans.warehouse.MAX_INPUT_BYTES_TO_GATHER"


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each Exchange in a formatted query plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_only_small_facts_are_repartitioned_by_month(
    spark, tmp_path, plan_of, monkeypatch
):
    repartitioned = []
    original_draft = TableStore.draft

    def spy_draft(store, name, df, *layout):
        repartitioned.append(
            any(
                MONTH_PARTITION in columns
                for columns in get_shuffle_columns(plan_of(df))
            )
        )
        return original_draft(store, name, df, *layout)

    movements = [
        dict(sku="A", moved_at=parse_utc(f"2024-0{month}-15")) for month in (7, 8, 8)
    ]
    source = write_extracts(
        tmp_path / "new extracts", ref_codes=CODES, inventory_movements=movements
    )
    monkeypatch.setattr(TableStore, "draft", spy_draft)
    small_df = Warehouse(spark, source).refresh(fact_inventory_transaction)
    monkeypatch.setattr(GATHER_LIMIT, 1000, raising=False)
    large_df = Warehouse(spark, source).refresh(fact_inventory_transaction)

    assert repartitioned == [True, False]
    assert rows(large_df) == rows(small_df)
    partition_dirs = {file.split("/")[-2] for file in large_df.inputFiles()}
    assert partition_dirs == {f"{MONTH_PARTITION}=2024-0{month}-01" for month in (7, 8)}


def test_facts_do_not_shuffle_surrogate_keys(spark, extracts, plan_of):
    warehouse = Warehouse(spark, extracts())
    for fact in MODEL_FACTS:
        key_columns = {
            column for column in warehouse[fact].columns if column.endswith("_key")
        }
        shuffle_columns = get_shuffle_columns(plan_of(warehouse[fact]))
        assert key_columns and shuffle_columns, fact
        assert not key_columns & set().union(*shuffle_columns), fact


def test_surrogate_keys_are_compressed_on_disk(spark, tmp_path):
    keys_df = spark.range(0, 10_000, numPartitions=1).select(
        surrogate_key("id").alias("key")
    )
    Warehouse(spark, tmp_path, str(tmp_path)).store.replace("gold/keys", keys_df)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 40 * 10_000
    )


def test_null_join_keys_do_not_skew_point_in_time_join(spark):
    sales_df = spark.range(4000).select(
        when(col("id") < 3, "c").alias("customer"),
        timestamp_seconds("id").alias("sold_at"),
    )
    changes_df = spark.range(1, 3).select(
        lit("c").alias("customer"),
        timestamp_seconds("id").alias("changed_at"),
        col("id").alias("tier"),
        "id",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = point_in_time_join(
            sales_df, changes_df, "customer", "sold_at", "changed_at", "id"
        )
        partition_sizes = [
            n for (n,) in rows(joined_df.groupBy(spark_partition_id()).count(), "count")
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1000
    assert rows(joined_df.dropna(subset="customer"), "tier") == [(1,), (2,), (None,)]


def test_sale_lines_join_to_dimensions_without_extra_shuffle(spark, tmp_path, plan_of):
    warehouse = Warehouse(spark, tmp_path)
    version_df = create_literal_df(
        spark,
        [("p1", "KETTLE", "c1", "c", "GOLD", "master")],
        "product_version_key string, category_code string, customer_version_key string, "
        "customer_key string, loyalty_tier string, master_id string",
    ).withColumn("valid_from", timestamp_seconds(lit(0)))
    warehouse.provide(dimensions.dim_product, version_df)
    warehouse.provide(dimensions.dim_customer, version_df.drop("master_id"))
    warehouse.provide(dimensions.bridge_account_master, version_df)
    sale_rows = [
        (1, "c", None),
        (2, "c", "UNKNOWN"),
        (3, None, "UNKNOWN"),
        (4, "guest", "GUEST"),
    ]
    placeholder_key = members.placeholder_key("customer", col("kind"))
    lines_df = create_literal_df(
        spark, sale_rows, "line_id int, customer_key string, kind string"
    ).withColumns(
        {
            "product_version_key": lit("p1"),
            "customer_version_key": coalesce(placeholder_key, lit("c1")),
            **dict.fromkeys(["order_id", "txn_id"], lit(1)),
            **dict.fromkeys(["net_amount", "confirmed_revenue_excl_tax"], lit(5)),
        }
    )
    warehouse.provide(sales_facts.fact_store_sale_line, lines_df.filter("line_id < 4"))
    warehouse.provide(
        sales_facts.fact_ecommerce_order_line, lines_df.filter("line_id = 4")
    )

    joined_df = links.join_sale_lines_to_dimensions(warehouse)
    assert get_shuffle_columns(plan_of(joined_df)) == []
    assert rows(
        joined_df, "line_id", "customer_member", "loyalty_tier", "master_id"
    ) == [
        (1, "VERSION", "GOLD", "master"),
        (2, "UNKNOWN", None, "master"),
        (3, "UNKNOWN", None, None),
        (4, "GUEST", None, None),
    ]


def test_similarity_join_shuffles_sets_as_text_and_prefilters_by_bitmask(
    spark, plan_of
):
    def make_tokens(start: int, stop: int) -> list[str]:
        return sorted(f"w{i}" for i in range(start, stop))

    # The larger sets have more tokens than the bitmask has bits.
    token_sets = [
        make_tokens(0, 9),
        make_tokens(1, 10),
        make_tokens(5, 14),
        make_tokens(100, 190),
        make_tokens(110, 200),
    ]
    records_df = create_literal_df(
        spark, enumerate(token_sets), "id int, words array<string>"
    )
    pairs_df = link_similar_sets(records_df, "id", "words", 0.8)
    plan = plan_of(pairs_df)
    assert not any(
        {"tokens", "right_tokens"} & columns for columns in get_shuffle_columns(plan)
    )
    assert re.search("Join condition: .*bit_count.*array_intersect", plan)
    assert {(*sorted(pair), score) for *pair, score in rows(pairs_df)} == {
        (0, 1, 0.8),
        (3, 4, 0.8),
    }


def test_profiling_repartitions_high_cardinality_columns_before_counting(
    spark, plan_of
):
    sparse_col = when(col("id") % 2 == 1, col("id").cast("string"))
    input_df = spark.range(400_000).withColumns(
        {"sparse": sparse_col, "digit": col("id") % 10}
    )
    profile_df = profile_columns({"t": input_df})
    assert {"column_no", "slot_bigint", "slot_string"} in get_shuffle_columns(
        plan_of(profile_df)
    )
    assert rows(profile_df) == [
        ("t", "digit", 400_000, 0, 10, False, "0", "9"),
        ("t", "id", 400_000, 0, 400_000, True, "0", "399999"),
        ("t", "sparse", 400_000, 200_000, 200_000, False, "1", "99999"),
    ]


def test_only_potential_loss_movements_are_deduplicated(spark, extracts, plan_of):
    def make_movement(
        movement_id: int, movement_type: str, quantity: int, **extra_fields
    ) -> dict:
        time_fields = dict(moved_at=parse_utc("2024-08-01"))
        return dict(
            movement_id=movement_id,
            movement_type=movement_type,
            quantity=quantity,
            **time_fields,
            **extra_fields,
        )

    potential_losses = [
        make_movement(1, " dmg", 1),
        make_movement(2, "PICK", 10),
        make_movement(3, "PCK", 100, node_type="WAREHOUSE"),
    ]
    non_losses = [
        make_movement(4, "PICK", 1000, reference_number="EC-1"),
        make_movement(5, "RCVD", 1000),
    ]
    source = extracts(
        inventory_movements=[*potential_losses, *potential_losses, *non_losses]
    )
    impact_df = JOBS["ambiguity_alternatives_impact"](spark, source).filter(
        "anomaly_code = 'B3'"
    )
    assert re.search("Condition : .*DMG", plan_of(impact_df))
    assert rows(impact_df, "chosen_value", "alternative_value") == [(1, 111)]
