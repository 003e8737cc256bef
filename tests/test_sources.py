"""Connection settings build the connector options and keep secrets out of repr."""

from pingcast.sources import topics
from pingcast.sources.jdbc import JdbcConnection, JdbcPartitioning, append_table, table_reader_options
from pingcast.sources.topics import TopicConnection


def test_topic_options_hide_password():
    # Made-up login for the test.
    conn = TopicConnection("broker:9091", username="reader", password="not-a-real-secret")
    opts = conn.options()
    assert opts["kafka.bootstrap.servers"] == "broker:9091"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="reader"' in opts["kafka.sasl.jaas.config"]
    assert "not-a-real-secret" not in repr(conn)


def test_topic_options_without_login():
    assert TopicConnection("localhost:9092").options() == {"kafka.bootstrap.servers": "localhost:9092"}


def test_jdbc_options_partitioned_scan_and_repr():
    # Made-up login for the test.
    conn = JdbcConnection("jdbc:postgresql://db:5432/de", user="app", password="not-a-real-secret")
    opts = table_reader_options(conn, "public.subscribers", JdbcPartitioning("id", 1, 1000, 8))
    assert opts["dbtable"] == "public.subscribers" and opts["numPartitions"] == "8"
    assert opts["partitionColumn"] == "id" and opts["driver"] == "org.postgresql.Driver"
    assert "not-a-real-secret" not in repr(conn)


class Recorder:
    """Stands in for Spark's readers and writers, whose connectors need a server, and notes what they are told."""

    def __init__(self):
        self.told = {}

    read = readStream = write = property(lambda self: self)

    def format(self, name):
        return self._note(format=name)

    def option(self, name, value):
        return self._note(**{name: value})

    def options(self, **options):
        return self._note(**options)

    def mode(self, name):
        return self._note(mode=name)

    def select(self, *columns):
        return self._note(columns=columns)

    def load(self):
        return self

    def save(self):
        self.told["saved"] = True

    def _note(self, **told):
        self.told |= told
        return self


def test_topic_readers_and_writer():
    conn = TopicConnection("broker:9092")
    told = topics.read_topic(Recorder(), conn, "pings", ending_offsets='{"pings":{"0":5}}').told
    assert told["format"] == "kafka" and told["subscribe"] == "pings" and told["kafka.bootstrap.servers"] == "broker:9092"
    assert told["startingOffsets"] == "earliest" and told["endingOffsets"] == '{"pings":{"0":5}}'
    told = topics.stream_topic(Recorder(), conn, "pings", "latest", max_offsets_per_trigger=10, min_partitions=64).told
    assert told["startingOffsets"] == "latest" and told["failOnDataLoss"] == "true"
    assert told["maxOffsetsPerTrigger"] == "10" and told["minPartitions"] == "64"
    rows = Recorder()
    topics.write_topic(rows, conn, "offers")
    assert rows.told["columns"] == ("key", "value") and rows.told["topic"] == "offers" and rows.told["saved"]


def test_rows_are_appended_to_database_tables():
    rows = Recorder()
    append_table(rows, JdbcConnection("jdbc:postgresql://db/ads", "me"), "public.feedback", num_connections=4)
    assert rows.told == {
        "format": "jdbc", "url": "jdbc:postgresql://db/ads", "driver": "org.postgresql.Driver", "user": "me",
        "dbtable": "public.feedback", "mode": "append", "numPartitions": "4", "saved": True,
    }


def test_later_messages_get_places_of_their_own(spark, tmp_path):
    path = str(tmp_path / "topic")
    for part in range(3):
        topics.publish_files(spark.createDataFrame([(f"k{part}", "a"), (None, "b")], "key string, value string").repartition(2), path, "t")
    rows = topics.read_envelope_files(spark, path).collect()
    assert len(rows) == 6 == len({(r.topic, r.partition, r.offset) for r in rows})
