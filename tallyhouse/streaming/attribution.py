"""Campaign attribution over the order stream and the clickstream.

A stream-stream join cannot retract results, but a late event can change a session's start time,
visitor or campaign tag. Both streams are therefore upserted into one table of attribution inputs
(``evidence``), and each micro-batch recomputes attribution only for the affected visitors.

The inputs are bucketed by visitor, and a session index (``filings``) maps each session to its
visitor. A micro-batch reads only the buckets that contain its sessions and visitors.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from tallyhouse.bronze import tables as bronze
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.governance import INFERRED, certainty_literal
from tallyhouse.policy import Policy
from tallyhouse.session import materialise, release_materialised
from tallyhouse.silver import clickstream, sales
from tallyhouse.streaming.runner import StreamingJob, StreamOptions

_ORDER_COLUMNS = ("order_id", "visitor_id", "placed_ts")
_SESSION_INDEX_COLUMNS = ("session_id", "visitor_id")
_ATTRIBUTION_COLUMNS = ("order_id", "attributed_session_id", "session_start")


def _build_attribution_inputs(
    orders: DataFrame, events: DataFrame, policy: Policy
) -> DataFrame:
    """Union the orders to attribute with sessions that have at least one campaign-tagged event."""
    candidate_orders = clickstream.orders_to_attribute(
        sales.placed_orders(orders, policy=policy), policy
    )
    sessions = clickstream.summarise_sessions(
        events.filter(clickstream.in_shop_session()),
        policy,
        ever_tagged=bool_or(col("utm_campaign") == policy.campaign_tag),
    )
    return union_by_name(
        [
            candidate_orders.select(*_ORDER_COLUMNS),
            sessions.filter("ever_tagged").select(
                "visitor_id", "session_id", "started_ts", "utm_campaign"
            ),
        ]
    )


def stream_campaign_attribution(
    spark: SparkSession, source_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Incrementally attribute campaign orders to tagged sessions, regardless of arrival order."""
    with StreamingJob("campaign_attribution", spark, source_dir, **options) as job:
        policy = job.policy
        input_stream = _build_attribution_inputs(
            job.read(bronze.ec_orders), job.read(bronze.web_events), policy
        )
        inputs_table = job.table(
            "evidence",
            input_stream,
            [*_SESSION_INDEX_COLUMNS, "order_id"],
            bucketed_by="visitor_id",
        )
        session_index = job.table(
            "filings",
            input_stream.select(*_SESSION_INDEX_COLUMNS),
            ["session_id"],
            bucketed_by="session_id",
        )
        output_template = input_stream.select(
            "order_id", "session_id", "started_ts"
        ).toDF(*_ATTRIBUTION_COLUMNS)
        attributions = job.table("attributions", output_template, ["order_id"])

        def upsert_attributions(batch_df: DataFrame, batch_id: int) -> None:
            updates = materialise(batch_df)
            indexed_sessions = session_index.upsert(
                updates.dropna(subset="session_id").select(*_SESSION_INDEX_COLUMNS),
                batch_id,
            )
            # When a session's visitor changes, leave an untagged tombstone under the old visitor.
            tombstones = session_index.read(batch_id, of=indexed_sessions).subtract(
                indexed_sessions
            )
            changed_inputs = inputs_table.upsert(
                union_by_name([updates, tombstones]), batch_id
            )
            release_materialised(updates)
            affected_inputs = inputs_table.read(of=changed_inputs)
            orders = affected_inputs.dropna(subset="order_id").select(*_ORDER_COLUMNS)
            updated_attributions = clickstream.attribute_orders_to_campaign(
                orders, affected_inputs, policy
            )
            attributions.upsert(
                updated_attributions.select(*_ATTRIBUTION_COLUMNS), batch_id
            )

        job.on_updates("attributions", input_stream, upsert_attributions)

    confidence = lit(policy.attribution_confidence).alias("confidence")
    attributed_orders = attributions.read().dropna(subset="attributed_session_id")
    return attributed_orders.select("*", confidence, certainty_literal(INFERRED))
