"""Batch jobs: each reads the tables it needs from ``tables_dir`` and returns
its result as a lazy DataFrame."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingcast.functions.time import utc_date
from pingcast.operators import areas, nearest, reach
from pingcast.operators import campaigns as camp
from pingcast.operators import feedback as fb
from pingcast.operators import messages as msg
from pingcast.operators import offers as geo
from pingcast.operators import pings as png
from pingcast.operators import profile
from pingcast.operators import reports as rep
from pingcast.operators import subscribers as subs
from pingcast.operators import subscriptions as plans
from pingcast.operators import versions, visits
from pingcast.operators.dedup import last_per_key
from pingcast.plans.inputs import DEFAULT_AS_OF, MESSAGE_TABLES, table
from pingcast.schemas import CAMPAIGN_FIELDS, FEEDBACK_COLUMNS, FEEDBACK_SCHEMA, PLAN_FIELDS
from pingcast.session import new_run_dir
from pingcast.sources.tables import SnapshotTable, batch_rows, read_batches, write_batch, write_by_date
from pingcast.sources.topics import publish_files, read_envelope_files
from pingcast.streaming.pipelines import NEWEST_POSITION

RADIUS_M = 1000


def _written(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    """Write rows to a table of their own and return what it holds."""
    path = new_run_dir(spark, job)
    write_batch(rows, path, 0)
    return read_batches(spark, path, rows.schema)


def _published(spark: SparkSession, topic: str, rows: DataFrame) -> DataFrame:
    """Publish keyed messages to a topic kept in files and return what it holds, as text."""
    path = new_run_dir(spark, topic)
    publish_files(rows, path, topic)
    return msg.decode_envelope(read_envelope_files(spark, path)).select("key", "value")


# Pings ---------------------------------------------------------------------


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping message keys and values as text, envelope kept."""
    return msg.decode_envelope(table(spark, tables_dir, "ping_messages"))


def dedup_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings, one per client and whole second."""
    return png.dedup_pings(table(spark, tables_dir, "ping_messages"))


def ping_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping messages that are not valid pings, with the reason."""
    return _written(spark, "ping_quarantine", png.ping_quarantine(table(spark, tables_dir, "ping_messages")))


def ping_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ping topic partition: counts and offset and arrival ranges."""
    return rep.partition_summary(table(spark, tables_dir, "ping_messages"))


def ping_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping messages delivered more than once with byte-equal key and value."""
    return rep.redeliveries(table(spark, tables_dir, "ping_messages"))


def late_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings a 10-minute watermark would drop as late, with their mark."""
    return rep.late_pings(table(spark, tables_dir, "ping_messages"), delay_seconds=600)


def ingest_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: approximate median and p99 of ping arrival delay."""
    return rep.ingest_delay_quantiles(table(spark, tables_dir, "ping_messages"))


def approx_hourly_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: approximate distinct active clients."""
    return rep.hourly_active_clients(png.valid_pings(table(spark, tables_dir, "ping_messages")))


def top_pinging_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 clients with the most distinct pings."""
    return rep.top_clients(dedup_pings(spark, tables_dir), k=20)


def positions_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated pings landed as Parquet partitioned by event date, read back."""
    path = new_run_dir(spark, "positions_archive")
    rows = dedup_pings(spark, tables_dir).withColumn("event_date", utc_date(F.col("timestamp")))
    write_by_date(rows, path, "event_date", cluster_by=("client_id", "timestamp"))
    return spark.read.parquet(path).select("client_id", "timestamp", "lat", "lon", "event_date")


# Geo campaigns ----------------------------------------------------------------


def proximity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deduplicated ping and campaign pair within 1000 m."""
    return geo.campaign_pairs(dedup_pings(spark, tables_dir), table(spark, tables_dir, "geo_campaigns"), RADIUS_M)


def _offers(pings: DataFrame, tables_dir: str, with_validity: bool = False) -> DataFrame:
    campaigns = table(pings.sparkSession, tables_dir, "geo_campaigns")
    pairs = geo.campaign_pairs(pings, campaigns, RADIUS_M, with_validity=with_validity)
    return geo.to_offers(pairs, campaigns, prefix_len=6, as_of=DEFAULT_AS_OF)


def geo_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One offer per client-id prefix and campaign over the whole ping history."""
    return _offers(dedup_pings(spark, tables_dir), tables_dir)


def geo_offers_in_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo offers counting only pings made while the campaign ran."""
    return _offers(dedup_pings(spark, tables_dir), tables_dir, with_validity=True)


def geo_offers_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo offers, each ping meeting every campaign as it stood at that moment."""
    states = versions.campaign_versions(table(spark, tables_dir, "geo_campaigns"), table(spark, tables_dir, "geo_campaign_changes"))
    return versions.offers_by_version(dedup_pings(spark, tables_dir), states, RADIUS_M, prefix_len=6, as_of=DEFAULT_AS_OF)


def late_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo offers that would be lost if pings more than 10 minutes late were dropped.

    The pings are decoded once, into a table that all steps read.
    """
    place = ["partition", "offset"]
    decoded = _written(spark, "late_offers", rep.placed_pings(table(spark, tables_dir, "ping_messages")))
    late = rep.late_among(decoded, delay_seconds=600).select(*place)
    pings = decoded.where(png.is_valid_ping())
    in_time = pings.join(late, place, "left_anti")
    pairs = geo.campaign_pairs(png.one_per_second(in_time), table(spark, tables_dir, "geo_campaigns"), RADIUS_M)
    return geo.lost_to_lateness(_offers(png.one_per_second(pings), tables_dir), pairs, prefix_len=6)


def campaign_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients' visits to the surroundings of campaigns, ended by 30 minutes without a ping there."""
    return visits.campaign_visits(proximity_join(spark, tables_dir), gap_seconds=1800)


def campaign_weekly_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients near each campaign over rolling seven days, from stored daily summaries."""
    path = new_run_dir(spark, "daily_reach")
    write_by_date(reach.daily_reach(proximity_join(spark, tables_dir)), path, "day")
    summaries = spark.read.schema("adv_campaign_id long, clients binary, day date").parquet(path)
    return reach.rolling_reach(summaries, days=7)


def offer_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: how many were offered it, and how many of them came back on a later day."""
    return reach.offer_returns(proximity_join(spark, tables_dir), prefix_len=6)


def client_campaign_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five campaigns nearest to each client's latest position, at any distance."""
    pings = png.valid_pings(table(spark, tables_dir, "ping_messages"))
    latest = last_per_key(pings, ["client_id"], NEWEST_POSITION)
    sites = table(spark, tables_dir, "geo_campaigns").withColumnRenamed("id", "site")
    found = nearest.nearest_sites(latest.withColumnRenamed("client_id", "key"), sites, k=5)
    return found.select(F.col("key").alias("client_id"), "rank", F.col("site").alias("adv_campaign_id"), "distance")


def unserved_busy_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas where many clients pass out of range of all campaigns."""
    return areas.busy_areas(areas.unserved_pings(dedup_pings(spark, tables_dir), proximity_join(spark, tables_dir)), min_clients=5)


def offer_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo offers as JSON messages keyed by client-id prefix."""
    return _published(spark, "offers", camp.to_messages(geo_offers(spark, tables_dir), key="client_id", exclude=()))


def nearest_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deduplicated ping, the nearest campaign within 1000 m."""
    return geo.nearest_campaign(proximity_join(spark, tables_dir))


def offers_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: offers made and nearest and farthest distance."""
    return geo.offers_per_campaign(geo_offers(spark, tables_dir))


def offers_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client-id prefix: campaigns offered and nearest distance."""
    return geo.offers_per_client(geo_offers(spark, tables_dir))


def approx_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: approximate distinct clients within 1000 m."""
    return rep.campaign_reach(proximity_join(spark, tables_dir))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: pairs and approximate median and p90 distance."""
    return rep.distance_quantiles(proximity_join(spark, tables_dir))


def campaign_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of geo campaigns within 1000 m of each other."""
    return geo.campaign_overlap(table(spark, tables_dir, "geo_campaigns"), RADIUS_M)


def geo_campaign_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo campaigns that cannot match or have a broken validity window."""
    return rep.geo_campaign_checks(table(spark, tables_dir, "geo_campaigns"))


# Subscription plans -------------------------------------------------------------


def subscription_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan topic decoded: plan fields, then the envelope."""
    return plans.subscription_catalog(table(spark, tables_dir, "plan_messages"))


def subscription_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 decoded plan messages by partition and offset."""
    return plans.preview(subscription_catalog(spark, tables_dir), n=10)


def plan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan messages without a usable id or price, with the reason."""
    return _written(spark, "plan_quarantine", plans.plan_quarantine(table(spark, tables_dir, "plan_messages")))


def subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan version with its validity interval."""
    return plans.subscription_history(table(spark, tables_dir, "plan_messages"))


def _upserted(spark: SparkSession, job: str, messages: DataFrame, latest, key: str, order_by) -> DataFrame:
    """Upsert a topic's messages into a fresh table, one half of its partitions after the other."""
    versions = SnapshotTable(new_run_dir(spark, job))
    for half in (0, 1):
        versions.upsert(latest(messages.where(F.col("partition") % 2 == half)), [key], order_by)
    return versions.read(spark)


def subscription_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each plan, upserted into a plans table keyed by plan id."""
    messages = table(spark, tables_dir, "plan_messages")
    current = _upserted(spark, "subscription_latest", messages, plans.subscription_latest, "subscription_id", plans.NEWEST_PLAN)
    return current.select(*PLAN_FIELDS)


# Restaurant campaigns and delivery ------------------------------------------------------


def campaign_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight typed fields of each campaign message."""
    return camp.campaign_payloads(table(spark, tables_dir, "campaign_messages"))


def active_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign messages active at the delivery moment."""
    return camp.active_at(campaign_payloads(spark, tables_dir), as_of=DEFAULT_AS_OF)


def campaign_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign messages with a missing or unreadable field, with the reason."""
    return _written(spark, "campaign_quarantine", camp.campaign_quarantine(table(spark, tables_dir, "campaign_messages")))


def campaign_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each campaign, upserted into a table keyed by campaign id."""
    messages = table(spark, tables_dir, "campaign_messages")
    current = _upserted(spark, "campaign_latest", messages, camp.campaign_latest, "adv_campaign_id", camp.NEWEST_CAMPAIGN)
    return current.select(*CAMPAIGN_FIELDS)


def subscriber_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded campaign paired with its own restaurant's subscribers."""
    return camp.match_subscribers(campaign_payloads(spark, tables_dir), table(spark, tables_dir, "subscribers"))


def _deliveries(spark: SparkSession, tables_dir: str, match: str = "restaurant"):
    return camp.deliver(
        campaign_payloads(spark, tables_dir), table(spark, tables_dir, "subscribers"), DEFAULT_AS_OF, match
    )


def campaign_notifications_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback rows of one delivery run, computed as a batch."""
    return _deliveries(spark, tables_dir)[0]


def campaign_notifications_all_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active campaign delivered to every subscriber row."""
    return _deliveries(spark, tables_dir, match="all")[0]


def notification_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered notifications as JSON messages keyed by restaurant."""
    return _published(spark, "notifications", camp.to_messages(campaign_notifications_batch(spark, tables_dir), key="restaurant_id"))


def feedback_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows that would break a NOT NULL column, with the reason."""
    return _written(spark, "feedback_rejects", _deliveries(spark, tables_dir)[1])


def notification_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active campaign: notifications and distinct recipients of one run."""
    return fb.notification_fanout(campaign_notifications_batch(spark, tables_dir))


def append_new_feedback(spark: SparkSession, tables_dir: str, appended_path: str, run_id: int = 0) -> DataFrame:
    """Append the notifications that neither the feedback table nor ``appended_path`` has yet.

    Run ``run_id`` replaces its own rows when it is repeated, after a partial
    write too, so no pair is added twice. Returns all appended rows.
    """
    existing = table(spark, tables_dir, "subscriber_feedback")
    appended = batch_rows(spark, appended_path, FEEDBACK_SCHEMA)
    if appended is not None:
        keys = ["adv_campaign_id", "client_id"]
        existing = existing.select(*keys).union(appended.where(F.col("batch_id") != run_id).select(*keys))
    write_batch(fb.new_deliveries(campaign_notifications_batch(spark, tables_dir), existing), appended_path, run_id)
    return read_batches(spark, appended_path, FEEDBACK_SCHEMA)


def feedback_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications not yet in the feedback table, one per campaign and client, appended to it."""
    return append_new_feedback(spark, tables_dir, new_run_dir(spark, "feedback_new_rows")).select(*FEEDBACK_COLUMNS)


def feedback_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feedback table with the new deliveries merged in, swapped in atomically."""
    existing = table(spark, tables_dir, "subscriber_feedback")
    new = fb.new_deliveries(campaign_notifications_batch(spark, tables_dir), existing)
    merged = fb.merge_feedback(existing, new)
    snapshots = SnapshotTable(new_run_dir(spark, "feedback_merged"))
    snapshots.commit(merged)
    return snapshots.read(spark)


def feedback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: deliveries, recipients and recipients who replied."""
    return fb.feedback_summary(table(spark, tables_dir, "subscriber_feedback"))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign and client pairs the feedback table holds more than once."""
    return fb.duplicate_deliveries(table(spark, tables_dir, "subscriber_feedback"))


def subscriber_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct client and restaurant subscription."""
    return subs.current_subscriptions(table(spark, tables_dir, "subscribers"))


def restaurant_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: distinct subscribers and subscription rows."""
    return subs.restaurant_audience(table(spark, tables_dir, "subscribers"))


def subscribers_without_opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions left when clients who answered "unsubscribe" are taken off that restaurant's list."""
    return subs.without_opt_outs(table(spark, tables_dir, "subscribers"), table(spark, tables_dir, "subscriber_feedback"))


def append_campaign_updates(spark: SparkSession, tables_dir: str, appended_path: str, run_id: int = 0) -> DataFrame:
    """Append notifications about changed campaigns to the feedback rows in ``appended_path`` and publish them.

    What earlier runs appended counts as delivered, so no version goes out
    twice; run ``run_id`` replaces its own rows. Returns the rows of this run.
    """
    running = camp.active_at(camp.campaign_latest(table(spark, tables_dir, "campaign_messages")), as_of=DEFAULT_AS_OF)
    columns = ["adv_campaign_id", "client_id", "datetime_created"]
    delivered = table(spark, tables_dir, "subscriber_feedback").select(*columns)
    appended = batch_rows(spark, appended_path, FEEDBACK_SCHEMA)
    if appended is not None:
        delivered = delivered.union(appended.where(F.col("batch_id") != run_id).select(*columns))
    pairs = fb.changed_since_delivery(running, table(spark, tables_dir, "subscribers"), delivered)
    write_batch(camp.feedback_rows(pairs, DEFAULT_AS_OF)[0], appended_path, run_id)
    new = batch_rows(spark, appended_path, FEEDBACK_SCHEMA).where(F.col("batch_id") == run_id).select(*FEEDBACK_COLUMNS)
    publish_files(camp.to_messages(new, key="restaurant_id"), new_run_dir(spark, "updates"), "notifications")
    return new


def campaign_update_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications for recipients of campaigns that changed since and are still running."""
    return append_campaign_updates(spark, tables_dir, new_run_dir(spark, "campaign_updates"))


# All topics ----------------------------------------------------------------------------


def topic_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: the fields and JSON types that its messages carry."""
    topics = [table(spark, tables_dir, name) for name in MESSAGE_TABLES]
    return profile.field_profile(reduce(DataFrame.unionByName, topics))


# Keyed producer lines -------------------------------------------------------------------


def keyed_lines_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key:payload`` lines as keyed messages, split at the first colon."""
    return _published(spark, "campaigns", msg.keyed_lines(table(spark, tables_dir, "keyed_lines")))


def keyed_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed lines that would make unusable messages, with the reason."""
    return camp.keyed_line_rejects(table(spark, tables_dir, "keyed_lines"))


def keyed_lines_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign delivery run end to end on keyed text lines."""
    published = msg.keyed_lines(table(spark, tables_dir, "keyed_lines"))
    payloads = camp.campaign_payloads(published)
    return camp.deliver(payloads, table(spark, tables_dir, "subscribers"), DEFAULT_AS_OF)[0]
