"""Test that an upstream step shared by multiple facts is computed only once."""

from tallyhouse.gold.engagement_facts import fact_web_page_event, fact_web_session
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.store import TableStore
from tests.support import rows


def test_clickstream_facts_share_one_deduplication(spark, extracts, monkeypatch):
    tables_from_raw_events = []
    original_draft = TableStore.draft

    def spy_on_draft(store, name, df, *layout):
        if any("web_events" in file for file in df.inputFiles()):
            tables_from_raw_events.append(name)
        return original_draft(store, name, df, *layout)

    monkeypatch.setattr(TableStore, "draft", spy_on_draft)
    events = [dict(event_id=event_id, session_id="visit") for event_id in (1, 2, 2)]
    warehouse = Warehouse(spark, extracts(web_events=events))
    warehouse.require([fact_web_session, fact_web_page_event])

    assert tables_from_raw_events == ["silver/page_events"]
    assert rows(warehouse[fact_web_session], "session_id", "page_count") == [
        ("visit", 2)
    ]
    assert rows(warehouse[fact_web_page_event], "event_id", "event_no") == [
        (1, 1),
        (2, 2),
    ]
