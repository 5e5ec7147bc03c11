"""Identity resolution: map visitor ids to ad clicks, contact details and persons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.text import (
    contact_hash,
    is_present,
    normalized_email,
    normalized_phone,
)
from funnelrank.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    is_valid_upload_time,
)
from funnelrank.operators.components import connected_components
from funnelrank.operators.features import (
    merge_visits,
    aggregate_visitor_features,
    viewed_products,
    aggregate_visits,
)
from funnelrank.operators.joins import aggregate_as_of, join_lookup
from funnelrank.sources.schemas import VISITOR_ID_COLUMN


def with_latest_click(leads: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``click_id``: the visitor's latest ad click as of their last visit, breaking ties by the greatest id."""
    last_visit = F.col("last_visit_unixts")
    visits = leads.withColumn(
        "second", F.when(is_valid_upload_time(last_visit), last_visit)
    )
    click_events = clicks.filter(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias(VISITOR_ID_COLUMN),
        epoch_seconds(F.col("clicked_at")).alias("second"),
        F.struct("clicked_at", "gclid").alias("click"),
    )
    lead_clicks = join_lookup(
        click_events,
        leads.select(VISITOR_ID_COLUMN).distinct(),
        [VISITOR_ID_COLUMN],
        "left_semi",
        spread_by=["second"],
    )
    matched = aggregate_as_of(
        visits,
        lead_clicks,
        VISITOR_ID_COLUMN,
        "second",
        {"click": F.max},
        SECONDS_PER_DAY,
    )
    return matched.select(*leads.columns, F.col("click.gclid").alias("click_id"))


def with_preferred_identifier(
    visits: DataFrame, clicks: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add ``id_type`` and ``identifier``: the latest ad click, falling back to the latest email's hash, if any."""
    latest_email = F.max(F.struct("updated_at", "record_id", "email"))["email"]
    emails_by_visitor = contacts.filter(F.col("email").contains("@")).groupBy(
        VISITOR_ID_COLUMN
    )
    email_hashes = emails_by_visitor.agg(
        contact_hash(normalized_email(latest_email)).alias("email_hash")
    )
    id_type = F.when(F.col("click_id").isNotNull(), "click").when(
        F.col("email_hash").isNotNull(), "email"
    )
    return join_lookup(
        with_latest_click(visits, clicks), email_hashes, [VISITOR_ID_COLUMN]
    ).select(
        *visits.columns,
        id_type.otherwise("none").alias("id_type"),
        F.coalesce("click_id", "email_hash").alias("identifier"),
    )


def normalize_contacts(contacts: DataFrame) -> DataFrame:
    """Return each known visitor's distinct normalized emails and phones as ``contact_type`` and ``contact``."""
    normalized = contacts.filter(is_present(F.col(VISITOR_ID_COLUMN))).select(
        VISITOR_ID_COLUMN,
        normalized_email(F.col("email")).alias("email"),
        normalized_phone(F.col("phone")).alias("phone"),
    )
    unpivoted = normalized.unpivot(
        VISITOR_ID_COLUMN, ["email", "phone"], "contact_type", "contact"
    )
    return unpivoted.filter(F.col("contact").isNotNull()).distinct()


def hash_audience_contacts(audience: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the audience's hashed contacts, each with its visitor count and maximum propensity score."""
    scores = audience.select(VISITOR_ID_COLUMN, "propensity_score")
    audience_contacts = join_lookup(
        normalize_contacts(contacts), scores, [VISITOR_ID_COLUMN], "inner"
    )
    return audience_contacts.groupBy(
        "contact_type", contact_hash(F.col("contact")).alias("contact_hash")
    ).agg(
        F.count("*").alias("visitors"),
        F.max("propensity_score").alias("propensity_score"),
    )


def find_linked_visitors(contacts: DataFrame) -> DataFrame:
    """Return visitors who share a contact, with the smallest id in their connected component as ``cluster_id``.

    Each visitor is linked only to the smallest visitor id sharing the contact, which avoids pairwise edges.
    """
    visitor_contacts = normalize_contacts(contacts)
    contact_stats = visitor_contacts.groupBy("contact").agg(
        F.min(VISITOR_ID_COLUMN).alias("hub"), F.count("*").alias("holders")
    )
    shared_contacts = join_lookup(
        visitor_contacts,
        contact_stats.filter(F.col("holders") > 1),
        ["contact"],
        "inner",
    )
    edges = shared_contacts.filter(F.col(VISITOR_ID_COLUMN) != F.col("hub")).select(
        VISITOR_ID_COLUMN, "hub"
    )
    return connected_components(edges).toDF(VISITOR_ID_COLUMN, "cluster_id")


def cluster_visitors(contacts: DataFrame) -> DataFrame:
    """Return the cluster id and cluster size for every known visitor in the contact records."""
    linked = find_linked_visitors(contacts)
    cluster_sizes = linked.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    visitors = (
        contacts.filter(is_present(F.col(VISITOR_ID_COLUMN)))
        .select(VISITOR_ID_COLUMN)
        .distinct()
    )
    return visitors.join(
        join_lookup(linked, cluster_sizes, ["cluster_id"]), VISITOR_ID_COLUMN, "left"
    ).select(
        VISITOR_ID_COLUMN,
        F.coalesce("cluster_id", VISITOR_ID_COLUMN).alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def build_person_features(sessions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Aggregate visitor features per cluster, with the number of merged ids as ``visitor_ids``.

    Sessions are reduced to visits and distinct products before ids are mapped to persons, to avoid shuffling hit arrays.
    """
    cluster_lookup = clusters.select(VISITOR_ID_COLUMN, "cluster_id")
    person_id = F.coalesce("cluster_id", VISITOR_ID_COLUMN)
    visits = join_lookup(
        aggregate_visits(sessions), cluster_lookup, [VISITOR_ID_COLUMN]
    ).withColumn(VISITOR_ID_COLUMN, person_id)
    products = join_lookup(
        viewed_products(sessions), cluster_lookup, [VISITOR_ID_COLUMN]
    ).select(person_id.alias(VISITOR_ID_COLUMN), "productsku")
    members = cluster_lookup.join(
        sessions.select(VISITOR_ID_COLUMN).distinct(), VISITOR_ID_COLUMN, "left_semi"
    )
    member_counts = members.groupBy(F.col("cluster_id").alias(VISITOR_ID_COLUMN)).agg(
        F.count("*").alias("visitor_ids")
    )
    features = aggregate_visitor_features(merge_visits(visits), products.distinct())
    default_count = F.col(VISITOR_ID_COLUMN).isNotNull().cast("long")
    return features.join(member_counts, VISITOR_ID_COLUMN, "left").withColumn(
        "visitor_ids", F.coalesce("visitor_ids", default_count)
    )
