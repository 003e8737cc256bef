"""Reference SQL (DuckDB) stating what the jobs return.

Each constant is a complete query over the input tables registered as views
under their table names (``ping_messages``, ``geo_campaigns``, ...). The
tests run these queries and compare them with the Spark jobs. JSON payloads
are decoded with the same rules as the jobs: an unusable value gives nulls,
a field of another JSON type is null, a number given for a text field
becomes its text, and field names are case-sensitive.
"""


def _text(j: str, f: str) -> str:
    return (
        f"CASE json_type({j}, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string({j}, '$.{f}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({j}, '$.{f}') AS VARCHAR) END"
    )


def _double(j: str, f: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '$.{f}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
        f"THEN CAST(json_extract({j}, '$.{f}') AS DOUBLE) END"
    )


def _integer(j: str, f: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '$.{f}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string({j}, '$.{f}') AS {sql_type}) END"
    )


def _object(v: str) -> str:
    return f"CASE WHEN json_valid({v}) AND json_type({v}) = 'OBJECT' THEN {v} END"


CAMPAIGN_TEXT = ("restaurant_id", "adv_campaign_id", "adv_campaign_content", "adv_campaign_owner", "adv_campaign_owner_contact")
CAMPAIGN_TIMES = ("adv_campaign_datetime_start", "adv_campaign_datetime_end", "datetime_created")
CAMPAIGN_LIST = ", ".join(CAMPAIGN_TEXT + CAMPAIGN_TIMES)

AS_OF = 1705276800

# Decoded ping messages, valid pings and one ping per client and second.
PING_DECODING = f"""
ping_text AS (
  SELECT "partition", "offset", "timestamp" AS arrival, key, value,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM ping_messages
),
ping_objects AS (SELECT *, {_object("v")} AS j FROM ping_text),
ping_fields AS (
  SELECT *, {_text("j", "client_id")} AS client_id, {_double("j", "timestamp")} AS epoch,
         {_double("j", "lat")} AS lat, {_double("j", "lon")} AS lon
  FROM ping_objects
),
pings AS (
  SELECT *, CASE WHEN epoch >= -62135596800 AND epoch < 253402300800
                 THEN make_timestamp(CAST(trunc(epoch) AS BIGINT) * 1000000) END AS ts
  FROM ping_fields
),
valid_pings AS (
  SELECT * FROM pings
  WHERE client_id IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
deduplicated_pings AS (
  SELECT client_id, ts AS "timestamp", lat, lon FROM valid_pings
  QUALIFY row_number() OVER (PARTITION BY client_id, ts ORDER BY epoch, lat, lon) = 1
)"""

# Every deduplicated ping and usable campaign within 1000 whole metres.
PING_CAMPAIGN_PAIRS = f"""
{PING_DECODING},
sites AS (
  SELECT * FROM geo_campaigns
  WHERE point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
haversine AS (
  SELECT p.client_id, p."timestamp", p.lat, p.lon, c.id AS adv_campaign_id, c.start_time, c.end_time,
         pow(sin(radians(c.point_lat - p.lat) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(c.point_lat)) * pow(sin(radians(c.point_lon - p.lon) / 2), 2) AS a
  FROM deduplicated_pings p CROSS JOIN sites c
),
pairs AS (
  SELECT client_id, "timestamp", lat, lon, adv_campaign_id, start_time, end_time,
         CAST(floor(2 * 6371000 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))) AS INTEGER) AS distance
  FROM haversine
  WHERE CAST(floor(2 * 6371000 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))) AS INTEGER) <= 1000
)"""

DEDUPLICATED_PINGS_SQL = f"WITH {PING_DECODING} SELECT * FROM deduplicated_pings"

DECODED_ENVELOPE_SQL = """
SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
       topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM ping_messages"""

CLIENT_POSITIONS_SQL = f"WITH {PING_DECODING} SELECT client_id, ts AS \"timestamp\", lat, lon FROM pings"

PING_QUARANTINE_SQL = f"""WITH {PING_DECODING}
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'malformed'
            WHEN client_id IS NULL THEN 'client_id' WHEN ts IS NULL THEN 'timestamp'
            ELSE 'coordinates' END AS reason,
       v AS value
FROM pings
WHERE NOT coalesce(client_id IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false)"""

LATE_PINGS_SQL = f"""WITH {PING_DECODING},
marked AS (
  SELECT "partition", "offset", client_id, ts, arrival,
         max(ts) OVER (ORDER BY arrival, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS mark
  FROM pings WHERE ts IS NOT NULL
)
SELECT "partition", "offset", client_id, ts AS event_time, timezone('UTC', arrival) AS arrival, mark
FROM marked WHERE ts < mark"""

TOP_PINGING_CLIENTS_SQL = f"""WITH {PING_DECODING},
counts AS (SELECT client_id, count(*) AS pings FROM deduplicated_pings GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY pings DESC, client_id) AS INTEGER) AS rank, client_id, pings
FROM counts ORDER BY pings DESC, client_id LIMIT 20"""

LATEST_CLIENT_POSITIONS_SQL = f"""WITH {PING_DECODING}
SELECT client_id, ts AS "timestamp", lat, lon FROM valid_pings
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY epoch DESC, lat, lon) = 1"""

ARCHIVED_POSITIONS_SQL = f"""WITH {PING_DECODING}
SELECT *, CAST("timestamp" AS DATE) AS event_date FROM deduplicated_pings"""

PING_PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min("offset") AS min_offset, max("offset") AS max_offset,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM ping_messages GROUP BY "partition" """

PING_REDELIVERIES_SQL = """
SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key, decode(value) AS value, count(*) AS copies,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM ping_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2"""

PING_CAMPAIGN_PAIRS_SQL = f"""WITH {PING_CAMPAIGN_PAIRS}
SELECT client_id, "timestamp", lat, lon, adv_campaign_id, distance FROM pairs"""

NEAREST_CAMPAIGN_SQL = f"""WITH {PING_CAMPAIGN_PAIRS}
SELECT client_id, "timestamp", adv_campaign_id, distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY client_id, "timestamp" ORDER BY distance, adv_campaign_id) = 1"""


def _offers_sql(condition: str = "TRUE") -> str:
    return f"""WITH {PING_CAMPAIGN_PAIRS},
firsts AS (
  SELECT substring(client_id, 1, 6) AS client_id, adv_campaign_id, distance FROM pairs
  WHERE {condition}
  QUALIFY row_number() OVER (PARTITION BY substring(client_id, 1, 6), adv_campaign_id ORDER BY "timestamp", distance) = 1
)
SELECT f.client_id, f.distance, c.id AS adv_campaign_id, c.name AS adv_campaign_name,
       c.description AS adv_campaign_description, timezone('UTC', c.start_time) AS adv_campaign_start_time,
       timezone('UTC', c.end_time) AS adv_campaign_end_time, c.point_lat AS adv_campaign_point_lat,
       c.point_lon AS adv_campaign_point_lon, make_timestamp({AS_OF} * 1000000::BIGINT) AS created_at
FROM firsts f JOIN geo_campaigns c ON c.id = f.adv_campaign_id"""


GEO_OFFERS_SQL = _offers_sql()

GEO_OFFERS_IN_VALIDITY_SQL = _offers_sql(
    "coalesce(\"timestamp\" > timezone('UTC', start_time) AND \"timestamp\" < timezone('UTC', end_time), false)"
)

# The state of a campaign at a ping is the last edit up to then, or its row in the table.
OFFERS_BY_VERSION_SQL = f"""WITH {PING_DECODING},
states AS (
  SELECT id, name, description, start_time, end_time, point_lat, point_lon, false AS deleted,
         TIMESTAMP '0001-01-01' AS since, -1 AS number, CAST(NULL AS BIGINT) AS change_id
  FROM geo_campaigns
  UNION ALL
  SELECT id, name, description, start_time, end_time, point_lat, point_lon, deleted,
         timezone('UTC', changed_at), change_id, change_id
  FROM geo_campaign_changes
),
moments AS (SELECT DISTINCT "timestamp" FROM deduplicated_pings),
at_moment AS (
  SELECT m."timestamp", s.id, max(struct_pack(since := s.since, number := s.number)) AS latest
  FROM moments m JOIN states s ON s.since <= m."timestamp" AND s.id IN (SELECT id FROM geo_campaign_changes)
  GROUP BY m."timestamp", s.id
),
matched AS (
  SELECT p.client_id, p."timestamp", p.lat, p.lon, s.*
  FROM deduplicated_pings p JOIN at_moment a ON a."timestamp" = p."timestamp"
  JOIN states s ON s.id = a.id AND s.since = a.latest.since AND s.number = a.latest.number
  UNION ALL
  SELECT p.client_id, p."timestamp", p.lat, p.lon, s.*
  FROM deduplicated_pings p JOIN states s ON s.id NOT IN (SELECT id FROM geo_campaign_changes)
),
distances AS (
  SELECT *, pow(sin(radians(point_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(point_lat)) * pow(sin(radians(point_lon - lon) / 2), 2) AS a
  FROM matched
  WHERE NOT deleted AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
near AS (
  SELECT *, CAST(floor(2 * 6371000 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))) AS INTEGER) AS distance
  FROM distances
)
SELECT substring(client_id, 1, 6) AS client_id, distance, id AS adv_campaign_id, name AS adv_campaign_name,
       description AS adv_campaign_description, timezone('UTC', start_time) AS adv_campaign_start_time,
       timezone('UTC', end_time) AS adv_campaign_end_time, point_lat AS adv_campaign_point_lat,
       point_lon AS adv_campaign_point_lon, make_timestamp({AS_OF} * 1000000::BIGINT) AS created_at, change_id
FROM near WHERE distance <= 1000
QUALIFY row_number() OVER (PARTITION BY substring(client_id, 1, 6), id ORDER BY "timestamp", distance) = 1"""

LATE_OFFERS_SQL = f"""WITH {PING_CAMPAIGN_PAIRS},
late AS ({LATE_PINGS_SQL}),
in_time AS (
  SELECT client_id, ts, lat, lon FROM valid_pings v
  WHERE NOT EXISTS (SELECT 1 FROM late l WHERE l."partition" = v."partition" AND l."offset" = v."offset")
  QUALIFY row_number() OVER (PARTITION BY client_id, ts ORDER BY epoch, lat, lon) = 1
),
in_time_keys AS (
  SELECT DISTINCT substring(i.client_id, 1, 6) AS client_id, p.adv_campaign_id
  FROM in_time i JOIN (SELECT DISTINCT lat, lon, adv_campaign_id FROM pairs) p ON p.lat = i.lat AND p.lon = i.lon
  UNION
  SELECT substring(i.client_id, 1, 6), c.id FROM in_time i JOIN sites c ON true
  WHERE NOT EXISTS (SELECT 1 FROM deduplicated_pings d WHERE d.lat = i.lat AND d.lon = i.lon)
    AND floor(2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(c.point_lat - i.lat) / 2), 2)
        + cos(radians(i.lat)) * cos(radians(c.point_lat)) * pow(sin(radians(c.point_lon - i.lon) / 2), 2))))) <= 1000
)
SELECT o.* FROM ({GEO_OFFERS_SQL}) o ANTI JOIN in_time_keys k
ON k.client_id = o.client_id AND k.adv_campaign_id = o.adv_campaign_id"""

CAMPAIGN_VISITS_SQL = f"""WITH {PING_CAMPAIGN_PAIRS},
starts AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM pairs WINDOW w AS (PARTITION BY client_id, adv_campaign_id ORDER BY "timestamp")
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY client_id, adv_campaign_id ORDER BY "timestamp") AS visit
  FROM starts
)
SELECT client_id, adv_campaign_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end,
       count(*) AS pings, min(distance) AS nearest
FROM numbered GROUP BY client_id, adv_campaign_id, visit"""

OFFER_RETURNS_SQL = f"""WITH {PING_CAMPAIGN_PAIRS},
offers AS (
  SELECT substring(client_id, 1, 6) AS prefix, adv_campaign_id, min("timestamp") AS offered_at
  FROM pairs GROUP BY ALL
)
SELECT adv_campaign_id, count(*) AS offered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.adv_campaign_id = o.adv_campaign_id
         AND substring(p.client_id, 1, 6) = o.prefix AND p."timestamp"::DATE > o.offered_at::DATE)) AS returned
FROM offers o GROUP BY adv_campaign_id"""

CLIENT_SUGGESTIONS_SQL = f"""WITH positions AS ({LATEST_CLIENT_POSITIONS_SQL}),
distances AS (
  SELECT client_id, id, pow(sin(radians(point_lat - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(point_lat)) * pow(sin(radians(point_lon - lon) / 2), 2) AS a
  FROM positions CROSS JOIN geo_campaigns
  WHERE point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
whole AS (
  SELECT client_id, id, CAST(floor(2 * 6371000 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))) AS INTEGER) AS distance
  FROM distances
)
SELECT client_id, CAST(row_number() OVER w AS INTEGER) AS rank, id AS adv_campaign_id, distance
FROM whole WINDOW w AS (PARTITION BY client_id ORDER BY distance, id)
QUALIFY row_number() OVER w <= 5"""

LAUNCH_OFFERS_SQL = f"""WITH {PING_DECODING},
launches AS (
  SELECT * FROM geo_campaign_changes WHERE id NOT IN (SELECT id FROM geo_campaigns)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) = 1
),
distances AS (
  SELECT p.*, l.id, l.name, l.description, timezone('UTC', l.changed_at) AS launched_at,
         pow(sin(radians(point_lat - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(point_lat)) * pow(sin(radians(point_lon - lon) / 2), 2) AS a
  FROM deduplicated_pings p JOIN launches l
  ON p."timestamp" <= timezone('UTC', l.changed_at) AND p."timestamp" >= timezone('UTC', l.changed_at) - INTERVAL 24 HOUR
  WHERE NOT deleted AND point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
near AS (
  SELECT *, CAST(floor(2 * 6371000 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))) AS INTEGER) AS distance
  FROM distances
)
SELECT substring(client_id, 1, 6) AS client_id, id AS adv_campaign_id, name AS adv_campaign_name,
       description AS adv_campaign_description, distance, "timestamp" AS last_seen, launched_at
FROM near WHERE distance <= 1000
QUALIFY row_number() OVER (PARTITION BY substring(client_id, 1, 6), id ORDER BY "timestamp" DESC, distance) = 1"""

PING_DEDUP_STATE_SQL = f"""WITH {PING_DECODING}
SELECT DISTINCT client_id, ts AS "timestamp" FROM valid_pings
WHERE ts > (SELECT max(ts) FROM valid_pings) - INTERVAL 10 MINUTE"""

OFFERS_PER_CAMPAIGN_SQL = f"""WITH offers AS ({GEO_OFFERS_SQL})
SELECT adv_campaign_id, count(*) AS offers, min(distance) AS nearest, max(distance) AS farthest
FROM offers GROUP BY adv_campaign_id"""

OFFERS_PER_CLIENT_SQL = f"""WITH offers AS ({GEO_OFFERS_SQL})
SELECT client_id, count(*) AS campaigns, min(distance) AS nearest FROM offers GROUP BY client_id"""

CAMPAIGN_OVERLAP_SQL = """
WITH sites AS (
  SELECT * FROM geo_campaigns WHERE point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180
),
hav AS (
  SELECT a.id AS id_a, b.id AS id_b,
         pow(sin(radians(b.point_lat - a.point_lat) / 2), 2)
         + cos(radians(a.point_lat)) * cos(radians(b.point_lat)) * pow(sin(radians(b.point_lon - a.point_lon) / 2), 2) AS h
  FROM sites a JOIN sites b ON a.id < b.id
)
SELECT id_a, id_b, CAST(floor(2 * 6371000 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0)))) AS INTEGER) AS distance
FROM hav
WHERE CAST(floor(2 * 6371000 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0)))) AS INTEGER) <= 1000"""

GEO_CAMPAIGN_CHECKS_SQL = """
SELECT id, CASE WHEN NOT coalesce(point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180, false) THEN 'point'
                WHEN start_time IS NULL THEN 'start_time' WHEN end_time IS NULL THEN 'end_time'
                WHEN end_time <= start_time THEN 'window' END AS reason
FROM geo_campaigns
WHERE NOT coalesce(point_lat BETWEEN -90 AND 90 AND point_lon BETWEEN -180 AND 180, false)
   OR start_time IS NULL OR end_time IS NULL OR end_time <= start_time"""

# Decoded subscription plan messages, with the envelope as text.
PLAN_DECODING = f"""
plan_text AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM plan_messages
),
plan_objects AS (SELECT *, {_object("v")} AS j FROM plan_text),
plans AS (
  SELECT {_integer("j", "subscription_id", "INTEGER")} AS subscription_id, {_text("j", "name")} AS name,
         {_text("j", "description")} AS description, {_double("j", "price")} AS price,
         {_text("j", "currency")} AS currency,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key, v AS value, topic, "partition", "offset",
         timezone('UTC', "timestamp") AS "timestamp", "timestampType", j
  FROM plan_objects
)"""

PLAN_COLUMNS = 'subscription_id, name, description, price, currency, key, value, topic, "partition", "offset", "timestamp", "timestampType"'

SUBSCRIPTION_CATALOG_SQL = f"WITH {PLAN_DECODING} SELECT {PLAN_COLUMNS} FROM plans"

SUBSCRIPTION_PREVIEW_SQL = f'WITH {PLAN_DECODING} SELECT {PLAN_COLUMNS} FROM plans ORDER BY "partition", "offset", topic LIMIT 10'

PLAN_QUARANTINE_SQL = f"""WITH {PLAN_DECODING}
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'malformed'
            WHEN subscription_id IS NULL THEN 'subscription_id' ELSE 'price' END AS reason, value
FROM plans WHERE value IS NULL OR j IS NULL OR subscription_id IS NULL OR price IS NULL"""

LATEST_SUBSCRIPTIONS_SQL = f"""WITH {PLAN_DECODING}
SELECT subscription_id, name, description, price, currency FROM plans WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

SUBSCRIPTION_HISTORY_SQL = f"""WITH {PLAN_DECODING}
SELECT "partition", "offset", subscription_id, name, description, price, currency, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY subscription_id ORDER BY "timestamp", "partition", "offset") AS valid_to
FROM plans WHERE subscription_id IS NOT NULL"""

# Decoded restaurant campaign messages.
CAMPAIGN_DECODING = f"""
campaign_text AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM campaign_messages
),
campaign_objects AS (SELECT *, {_object("v")} AS j FROM campaign_text),
campaigns AS (
  SELECT {", ".join(f"{_text('j', f)} AS {f}" for f in CAMPAIGN_TEXT)},
         {", ".join(f"{_integer('j', f, 'BIGINT')} AS {f}" for f in CAMPAIGN_TIMES)},
         "partition", "offset", "timestamp" AS arrival, value, v, j
  FROM campaign_objects
),
active AS (
  SELECT * FROM campaigns
  WHERE adv_campaign_datetime_start < {AS_OF} AND adv_campaign_datetime_end > {AS_OF}
),
deliveries AS (
  SELECT a.restaurant_id, a.adv_campaign_id, a.adv_campaign_content, a.adv_campaign_owner,
         a.adv_campaign_owner_contact, a.adv_campaign_datetime_start, a.adv_campaign_datetime_end,
         a.datetime_created, s.client_id, CAST({AS_OF} AS BIGINT) AS trigger_datetime_created
  FROM active a JOIN subscribers s ON s.restaurant_id = a.restaurant_id
)"""

COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CAMPAIGN_TEXT + CAMPAIGN_TIMES + ("client_id",))

CAMPAIGN_PAYLOADS_SQL = f"WITH {CAMPAIGN_DECODING} SELECT {CAMPAIGN_LIST} FROM campaigns"

ACTIVE_CAMPAIGNS_SQL = f"WITH {CAMPAIGN_DECODING} SELECT {CAMPAIGN_LIST} FROM active"

CAMPAIGN_QUARANTINE_SQL = f"""WITH {CAMPAIGN_DECODING}
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'malformed'
            {" ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in CAMPAIGN_TEXT + CAMPAIGN_TIMES)} END AS reason,
       v AS value
FROM campaigns WHERE NOT ({" AND ".join(f"{c} IS NOT NULL" for c in CAMPAIGN_TEXT + CAMPAIGN_TIMES)})"""

LATEST_CAMPAIGNS_SQL = f"""WITH {CAMPAIGN_DECODING}
SELECT {CAMPAIGN_LIST} FROM campaigns WHERE adv_campaign_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY adv_campaign_id
                           ORDER BY datetime_created DESC NULLS LAST, arrival DESC, "partition" DESC, "offset" DESC) = 1"""

CAMPAIGN_SUBSCRIBER_PAIRS_SQL = f"""WITH {CAMPAIGN_DECODING}
SELECT {", ".join("c." + f for f in CAMPAIGN_TEXT + CAMPAIGN_TIMES)}, s.client_id
FROM campaigns c JOIN subscribers s ON s.restaurant_id = c.restaurant_id"""

NOTIFICATIONS_SQL = f"""WITH {CAMPAIGN_DECODING}
SELECT *, CAST(NULL AS VARCHAR) AS feedback FROM deliveries WHERE {COMPLETE}"""

NOTIFICATIONS_TO_ALL_SQL = f"""WITH {CAMPAIGN_DECODING}
SELECT {", ".join("a." + f for f in CAMPAIGN_TEXT + CAMPAIGN_TIMES)}, s.client_id,
       CAST({AS_OF} AS BIGINT) AS trigger_datetime_created, CAST(NULL AS VARCHAR) AS feedback
FROM active a CROSS JOIN subscribers s
WHERE {" AND ".join(f"a.{c} IS NOT NULL" for c in CAMPAIGN_TEXT + CAMPAIGN_TIMES)} AND s.client_id IS NOT NULL"""

FEEDBACK_REJECTS_SQL = f"""WITH {CAMPAIGN_DECODING}
SELECT *, concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in CAMPAIGN_TEXT + CAMPAIGN_TIMES + ("client_id",))}) AS reason
FROM deliveries WHERE NOT ({COMPLETE})"""

NOTIFICATION_FANOUT_SQL = f"""WITH n AS ({NOTIFICATIONS_SQL})
SELECT adv_campaign_id, count(*) AS notifications, count(DISTINCT client_id) AS recipients
FROM n GROUP BY adv_campaign_id"""

NEW_FEEDBACK_ROWS_SQL = f"""WITH n AS ({NOTIFICATIONS_SQL}),
fresh AS (
  SELECT * FROM n
  WHERE NOT EXISTS (SELECT 1 FROM subscriber_feedback f
                    WHERE f.adv_campaign_id = n.adv_campaign_id AND f.client_id = n.client_id)
)
SELECT * FROM fresh
QUALIFY row_number() OVER (PARTITION BY adv_campaign_id, client_id
  ORDER BY datetime_created DESC, adv_campaign_datetime_end DESC, restaurant_id, adv_campaign_content,
           adv_campaign_owner, adv_campaign_owner_contact, adv_campaign_datetime_start) = 1"""

KEYED_LINES_SQL = """
SELECT CASE WHEN strpos(line, ':') > 0 THEN substring(line, 1, strpos(line, ':') - 1) END AS key,
       CASE WHEN strpos(line, ':') > 0 THEN substring(line, strpos(line, ':') + 1) ELSE line END AS value
FROM keyed_lines"""

KEYED_LINE_REJECTS_SQL = f"""WITH k AS (SELECT line, q.key, q.value FROM keyed_lines,
  LATERAL (SELECT CASE WHEN strpos(line, ':') > 0 THEN substring(line, 1, strpos(line, ':') - 1) END AS key,
                  CASE WHEN strpos(line, ':') > 0 THEN substring(line, strpos(line, ':') + 1) ELSE line END AS value) q)
SELECT line, CASE WHEN key IS NULL OR key = '' THEN 'no_key' ELSE 'malformed' END AS reason FROM k
WHERE key IS NULL OR key = '' OR NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"""

KEYED_LINE_NOTIFICATIONS_SQL = f"""
WITH lines AS (
  SELECT CASE WHEN strpos(line, ':') > 0 THEN substring(line, strpos(line, ':') + 1) ELSE line END AS v FROM keyed_lines
),
objects AS (SELECT CASE WHEN json_valid(v) THEN (CASE WHEN json_type(v) = 'OBJECT' THEN v END) END AS j FROM lines),
campaigns AS (
  SELECT {", ".join(f"{_text('j', f)} AS {f}" for f in CAMPAIGN_TEXT)},
         {", ".join(f"{_integer('j', f, 'BIGINT')} AS {f}" for f in CAMPAIGN_TIMES)}
  FROM objects
),
active AS (
  SELECT * FROM campaigns WHERE adv_campaign_datetime_start < {AS_OF} AND adv_campaign_datetime_end > {AS_OF}
),
deliveries AS (
  SELECT {", ".join("a." + f for f in CAMPAIGN_TEXT + CAMPAIGN_TIMES)}, s.client_id,
         CAST({AS_OF} AS BIGINT) AS trigger_datetime_created
  FROM active a JOIN subscribers s ON s.restaurant_id = a.restaurant_id
)
SELECT *, CAST(NULL AS VARCHAR) AS feedback FROM deliveries WHERE {COMPLETE}"""

DUPLICATE_DELIVERIES_SQL = """
SELECT adv_campaign_id, client_id, count(*) AS copies, list_sort(list(id)) AS ids
FROM subscriber_feedback GROUP BY adv_campaign_id, client_id HAVING count(*) >= 2"""

CAMPAIGN_UPDATES_SQL = f"""WITH latest AS ({LATEST_CAMPAIGNS_SQL}),
delivered AS (
  SELECT adv_campaign_id, client_id, max(datetime_created) AS version
  FROM subscriber_feedback GROUP BY adv_campaign_id, client_id
)
SELECT {", ".join("c." + f for f in CAMPAIGN_TEXT + CAMPAIGN_TIMES)}, d.client_id,
       CAST({AS_OF} AS BIGINT) AS trigger_datetime_created, CAST(NULL AS VARCHAR) AS feedback
FROM latest c JOIN delivered d ON d.adv_campaign_id = c.adv_campaign_id AND c.datetime_created > d.version
WHERE c.adv_campaign_datetime_start < {AS_OF} AND c.adv_campaign_datetime_end > {AS_OF}
  AND EXISTS (SELECT 1 FROM subscribers s WHERE s.client_id = d.client_id AND s.restaurant_id = c.restaurant_id)
  AND {" AND ".join(f"c.{f} IS NOT NULL" for f in CAMPAIGN_TEXT + CAMPAIGN_TIMES)}"""

SUBSCRIBERS_WITHOUT_OPT_OUTS_SQL = """
SELECT id, client_id, restaurant_id FROM subscribers s
WHERE NOT EXISTS (SELECT 1 FROM subscriber_feedback f
                  WHERE f.client_id = s.client_id AND f.restaurant_id = s.restaurant_id
                    AND regexp_full_match(f.feedback, '[\\s\\p{Z}]*unsubscribe[\\s\\p{Z}]*', 'i'))"""

TOPIC_FIELDS_SQL = f"""WITH messages AS (
  SELECT topic, value, "timestamp" FROM ping_messages UNION ALL SELECT topic, value, "timestamp" FROM campaign_messages
  UNION ALL SELECT topic, value, "timestamp" FROM plan_messages
),
texts AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM messages),
objects AS (SELECT *, {_object("v")} AS j FROM texts),
fields AS (SELECT topic, "timestamp", e.key AS field, e.type FROM objects, json_each(objects.j) e)
SELECT topic, field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       count(*) AS messages, timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen
FROM fields GROUP BY ALL"""

FEEDBACK_SUMMARY_SQL = """
SELECT adv_campaign_id, count(*) AS deliveries, count(DISTINCT client_id) AS recipients,
       count(DISTINCT client_id) FILTER (WHERE length(regexp_replace(feedback, '^\\s+|\\s+$', '', 'g')) > 0) AS responded
FROM subscriber_feedback GROUP BY adv_campaign_id"""

CURRENT_SUBSCRIPTIONS_SQL = """
SELECT min(id) AS id, client_id, restaurant_id FROM subscribers
WHERE client_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY client_id, restaurant_id"""

RESTAURANT_AUDIENCE_SQL = """
SELECT restaurant_id, count(DISTINCT client_id) AS subscribers, count(*) AS subscriber_rows FROM subscribers
WHERE client_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY restaurant_id"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "decode_envelope": DECODED_ENVELOPE_SQL,
        "dedup_pings": DEDUPLICATED_PINGS_SQL,
        "ping_quarantine": PING_QUARANTINE_SQL,
        "late_pings": LATE_PINGS_SQL,
        "top_pinging_clients": TOP_PINGING_CLIENTS_SQL,
        "positions_archive": ARCHIVED_POSITIONS_SQL,
        "ping_partition_summary": PING_PARTITION_SUMMARY_SQL,
        "ping_redeliveries": PING_REDELIVERIES_SQL,
        "proximity_join": PING_CAMPAIGN_PAIRS_SQL,
        "nearest_campaign": NEAREST_CAMPAIGN_SQL,
        "geo_offers": GEO_OFFERS_SQL,
        "geo_offers_in_validity": GEO_OFFERS_IN_VALIDITY_SQL,
        "geo_offers_by_version": OFFERS_BY_VERSION_SQL,
        "late_offers": LATE_OFFERS_SQL,
        "campaign_visits": CAMPAIGN_VISITS_SQL,
        "offer_returns": OFFER_RETURNS_SQL,
        "client_campaign_suggestions": CLIENT_SUGGESTIONS_SQL,
        "topic_field_profile": TOPIC_FIELDS_SQL,
        "campaign_update_notifications": CAMPAIGN_UPDATES_SQL,
        "subscribers_without_opt_outs": SUBSCRIBERS_WITHOUT_OPT_OUTS_SQL,
        "offers_per_campaign": OFFERS_PER_CAMPAIGN_SQL,
        "offers_per_client": OFFERS_PER_CLIENT_SQL,
        "campaign_overlap": CAMPAIGN_OVERLAP_SQL,
        "geo_campaign_checks": GEO_CAMPAIGN_CHECKS_SQL,
        "subscription_catalog": SUBSCRIPTION_CATALOG_SQL,
        "subscription_preview": SUBSCRIPTION_PREVIEW_SQL,
        "plan_quarantine": PLAN_QUARANTINE_SQL,
        "subscription_latest": LATEST_SUBSCRIPTIONS_SQL,
        "subscription_history": SUBSCRIPTION_HISTORY_SQL,
        "campaign_payloads": CAMPAIGN_PAYLOADS_SQL,
        "active_campaigns": ACTIVE_CAMPAIGNS_SQL,
        "campaign_quarantine": CAMPAIGN_QUARANTINE_SQL,
        "campaign_latest": LATEST_CAMPAIGNS_SQL,
        "subscriber_join": CAMPAIGN_SUBSCRIBER_PAIRS_SQL,
        "campaign_notifications_all_subscribers": NOTIFICATIONS_TO_ALL_SQL,
        "feedback_rejects": FEEDBACK_REJECTS_SQL,
        "notification_fanout": NOTIFICATION_FANOUT_SQL,
        "feedback_new_rows": NEW_FEEDBACK_ROWS_SQL,
        "keyed_lines_publish": KEYED_LINES_SQL,
        "keyed_line_rejects": KEYED_LINE_REJECTS_SQL,
        "keyed_lines_notifications": KEYED_LINE_NOTIFICATIONS_SQL,
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
        "feedback_summary": FEEDBACK_SUMMARY_SQL,
        "subscriber_current": CURRENT_SUBSCRIPTIONS_SQL,
        "restaurant_audience": RESTAURANT_AUDIENCE_SQL,
    }
