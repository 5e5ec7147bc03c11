"""Test precedence rules for settings, conversions and identifiers against hand-computed results."""

import hashlib
import math
from datetime import timedelta

from funnelrank.plans.activation.identities import resolve_identities
from funnelrank.plans.exports.ledger import dedupe_conversions
from funnelrank.plans.ingest.jobs import visit_funnels
from funnelrank.plans.scoring.snapshot import account_scores
from tests.builders import DAY, NOON, event, hit, lead, session, upload, write_tables


def test_account_setting_overrides_vertical_using_latest_finite_value(spark, tmp_path):
    def make_setting(setting_id: int, weight=None, cap=None, **target) -> dict:
        scope = "account" if "account_id" in target else "vertical"
        override = {"feature": "add_to_cart", "weight": weight, "cap": cap}
        return {"setting_id": setting_id, "applies_to": scope} | target | override

    settings = [
        make_setting(1, weight=100.0, account_id=2),
        make_setting(2, weight=20.0, account_id=2),
        make_setting(3, weight=math.nan, account_id=2),
        make_setting(4, cap=1, account_id=3),
        make_setting(9, weight=10.0, cap=2, target_name="garden"),
    ]
    data_dir = write_tables(
        tmp_path,
        web_sessions=[
            session("a", 1, [hit("3")] * 3, account=account)
            for account in (1, 2, 3, 4, 5)
        ],
        ad_accounts=[
            {"account_id": n, "vertical": "Garden" if n == 4 else "garden"}
            for n in (1, 2, 3, 4)
        ],
        score_settings=settings,
    )
    scores = dict(
        account_scores(spark, data_dir).select("account_id", "raw_score").collect()
    )
    assert scores == {
        1: 4 + 2 * 10,
        2: 4 + 2 * 20,
        3: 4 + 1 * 10,
        4: 4 + 3 * 8,
        5: 4 + 3 * 8,
    }


def test_conversion_deduplication_prefers_earliest_run_then_lowest_batch_then_highest_score(
    spark, tmp_path
):
    leads = [
        *[lead("by run", 10.0, batch_id=9, run_at=NOON), lead("by run", 90.0)],
        *[lead("by batch", 10.0), lead("by batch", 90.0, batch_id=2)],
        *[lead("by score", 10.0), lead("by score", 90.0)],
        lead("delivered"),
    ]
    non_blocking_cases = (
        {"status": "failed"},
        {"status": None},
        {"run_mode": "dry-run"},
        {"conversion_name": "Other"},
    )
    log = [
        upload("LEAD_SCORE_delivered"),
        upload("LEAD_SCORE_by run", NOON + timedelta(seconds=1)),
    ]
    log += [
        upload("LEAD_SCORE_by score", **overrides) for overrides in non_blocking_cases
    ]
    result_df = dedupe_conversions(
        spark, write_tables(tmp_path, scored_leads=leads, upload_log=log)
    )
    assert sorted(
        result_df.select("click_id", "conversion_value", "batch_id").collect()
    ) == [
        ("LEAD_SCORE_by batch", "10.00", 1),
        ("LEAD_SCORE_by run", "10.00", 9),
        ("LEAD_SCORE_by score", "90.00", 1),
    ]


def test_identity_resolution_prefers_latest_click_as_of_visit_over_latest_email(
    spark, tmp_path
):
    def make_contact(record_id: int, visitor: str, email: str, updated_at=NOON) -> dict:
        return {
            "record_id": record_id,
            "fullvisitorid": visitor,
            "email": email,
            "updated_at": updated_at,
        }

    clicks = [("zzz", -60), ("b", 0.5), ("a", 0.5), ("later", 1)]
    events = [
        event("clicked", at=NOON + timedelta(seconds=offset), gclid=gclid)
        for gclid, offset in clicks
    ]
    # These email addresses are synthetic test data.
    contacts = [
        make_contact(1, "clicked", "clicked@example.com"),
        make_contact(2, "mailed", "older.record@example.com"),
        make_contact(3, "mailed", " Winner@Example.com "),
        make_contact(4, "mailed", "undated@example.com", None),
        make_contact(5, "mailed", "n/a", NOON + timedelta(1)),
    ]
    leads = [lead(visitor) for visitor in ("clicked", "clicked", "mailed", "unknown")]
    data_dir = write_tables(
        tmp_path, scored_leads=leads, tag_events=events, crm_contacts=contacts
    )
    assert sorted(
        resolve_identities(spark, data_dir).drop("last_visit_unixts").collect()
    ) == [
        ("clicked", "click", "b"),
        ("mailed", "email", hashlib.sha256(b"winner@example.com").hexdigest()),
        ("unknown", "none", None),
    ]


def test_visit_spanning_midnight_is_not_counted_as_duplicate(spark, tmp_path):
    rows = [
        session("overnight"),
        session("overnight", day=DAY + timedelta(1)),
        *[session("repeated")] * 3,
    ]
    result_df = visit_funnels(spark, write_tables(tmp_path, web_sessions=rows))
    counts_df = result_df.select("fullvisitorid", "session_rows", "repeated_rows")
    assert sorted(counts_df.collect()) == [("overnight", 2, 0), ("repeated", 3, 2)]
