"""Identity resolution jobs that link visitors to ad clicks, contacts, CRM records and each other."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import DEFAULT_WINDOW, EXPORT_MODEL, DateRange, ScoreModel
from funnelrank.functions.text import is_present
from funnelrank.functions.times import is_valid_upload_time, build_period_filters
from funnelrank.operators.events import ad_clicks
from funnelrank.operators.identity import (
    with_preferred_identifier,
    cluster_visitors,
    hash_audience_contacts,
)
from funnelrank.operators.joins import join_lookup
from funnelrank.operators.scoring import build_model_features, select_audience
from funnelrank.operators.sync import newest_scores, build_score_entries
from funnelrank.sources.incremental import KeyedTable
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import VISITOR_ID_COLUMN
from funnelrank.sources.tables import read_table, scan_sessions, scan_top_tier


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each top-tier lead's visit by its latest valid ad click, falling back to a hashed email address."""
    is_valid = is_present(F.col(VISITOR_ID_COLUMN)) & is_valid_upload_time(
        F.col("last_visit_unixts")
    )
    visits = (
        scan_top_tier(spark, data_dir)
        .filter(is_valid)
        .select(VISITOR_ID_COLUMN, "last_visit_unixts")
        .distinct()
    )
    clicks = ad_clicks(read_table(spark, data_dir, "tag_events"))
    return with_preferred_identifier(
        visits, clicks, read_table(spark, data_dir, "crm_contacts")
    )


def hashed_contact_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    model: ScoreModel = EXPORT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Write the high-intent audience as hashed emails and phone numbers for contact matching, never in plaintext."""
    contacts = read_table(spark, data_dir, "crm_contacts")
    audience = select_audience(
        build_model_features(scan_sessions(spark, data_dir, window), model), model
    )
    return OutputFolder(spark, output).save(
        "contact_audience", hash_audience_contacts(audience, contacts)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitor IDs into persons by transitively matching shared emails and phone numbers."""
    return cluster_visitors(read_table(spark, data_dir, "crm_contacts"))


def crm_score_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    load_cuts: tuple[datetime, ...] = (datetime(2017, 5, 1),),
    output: str | None = None,
) -> DataFrame:
    """Upsert each CRM record's latest score and tier into a stored table for nurture campaigns.

    All leads, or those scored from ``since`` onward, are merged in batches split at ``load_cuts``. An older score never
    overwrites a newer one, so batches can be replayed or arrive out of order. Scores are stored per visitor and joined
    to the current contacts: a reassigned record gets its new visitor's score, and a removed record is deleted.
    """
    leads, contacts = (
        read_table(spark, data_dir, name) for name in ("scored_leads", "crm_contacts")
    )
    output_folder = OutputFolder(spark, output)
    batches = [
        build_score_entries(leads.filter(period))
        for period in build_period_filters("run_at", load_cuts, since)
    ]
    visitor_table = KeyedTable(
        output_folder.child("newest_scores"), batches[0].schema, [VISITOR_ID_COLUMN]
    )
    for entries in batches:
        visitor_table.merge(entries, newest_scores)

    latest = visitor_table.read().select(
        VISITOR_ID_COLUMN,
        "propensity_score",
        "activation_tier",
        "scored_at",
        "first_tier_1_at",
    )
    scored_contacts = join_lookup(
        contacts.select("record_id", VISITOR_ID_COLUMN),
        latest,
        [VISITOR_ID_COLUMN],
        "inner",
    )
    desired = scored_contacts.select("record_id", *latest.columns)
    crm_table = KeyedTable(
        output_folder.child("crm_scores"), desired.schema, ["record_id"]
    )
    existing = crm_table.read()
    crm_table.apply(
        upserts=desired.subtract(existing),
        deletes=existing.join(desired, "record_id", "left_anti"),
    )
    return crm_table.read()
