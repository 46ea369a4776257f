"""External store writers pass the right format and options (a recording writer, no live service)."""

from cardflow.sinks.external import (CASSANDRA_FORMAT, MONGODB_FORMAT, cassandra_batch_writer,
                                     mongodb_changelog_writer)


class Recorder:
    """Stands in for a DataFrame and its writer, recording every call."""

    def __init__(self):
        self.calls = []

    @property
    def write(self):
        return self

    def withColumn(self, name, col):
        self.calls.append(("withColumn", name))
        return self

    def format(self, f):
        self.calls.append(("format", f))
        return self

    def mode(self, m):
        self.calls.append(("mode", m))
        return self

    def option(self, k, v):
        self.calls.append(("option", k, v))
        return self

    def options(self, **kw):
        for k, v in kw.items():
            self.calls.append(("option", k, v))
        return self

    def save(self):
        self.calls.append(("save",))


def test_cassandra_writer(spark):
    rec = Recorder()
    # A made-up host name for the test; nothing connects to it.
    cassandra_batch_writer("ks", "detail", {"spark.cassandra.connection.host": "db"})(rec, 3)
    assert ("format", CASSANDRA_FORMAT) in rec.calls and ("mode", "append") in rec.calls
    assert ("option", "table", "detail") in rec.calls
    assert ("option", "spark.cassandra.connection.host", "db") in rec.calls
    assert rec.calls[-1] == ("save",)


def test_mongodb_writer_is_keyed_by_batch(spark):
    rec = Recorder()
    mongodb_changelog_writer("db", "year_counts", ["tran_year"])(rec, 7)
    assert ("withColumn", "batch_id") in rec.calls
    assert ("format", MONGODB_FORMAT) in rec.calls
    assert ("option", "idFieldList", "batch_id,tran_year") in rec.calls
    assert ("option", "operationType", "replace") in rec.calls


class ReaderRecorder(Recorder):
    """Stands in for a stream reader and the frame it loads."""

    def load(self):
        self.calls.append(("load",))
        return self

    def select(self, *cols):
        self.calls.append(("select", cols))
        return self


def test_kafka_source_options(spark):
    from cardflow.sources.topic_stream import kafka_stream
    rec = ReaderRecorder()
    # A made-up broker address for the test; nothing connects to it.
    kafka_stream(spark, "broker:9092", "card-txn", "latest", reader=rec, maxOffsetsPerTrigger="1000")
    assert ("format", "kafka") in rec.calls
    assert ("option", "kafka.bootstrap.servers", "broker:9092") in rec.calls
    assert ("option", "subscribe", "card-txn") in rec.calls
    assert ("option", "startingOffsets", "latest") in rec.calls
    assert ("option", "maxOffsetsPerTrigger", "1000") in rec.calls
    assert rec.calls[-1][0] == "select" and "value" in rec.calls[-1][1]


def test_changelogs_are_read_through_the_store_reader(spark):
    from cardflow.plans.serving import changelog_store_scan
    from cardflow.sources.document_store import mongodb_collection_reader

    class Store(Recorder):
        """Stands in for a reader; loads one made-up document."""

        def schema(self, schema):
            self.asked = schema
            return self

        def load(self):
            return spark.createDataFrame([("a",) + (None,) * (len(self.asked) - 2) + (5,)], self.asked)

    rec = Store()
    read = mongodb_collection_reader(spark, "db", {"connection.uri": "made-up"}, rec)
    rows = changelog_store_scan(spark, "", read, "years", "countries").collect()
    assert [tuple(r) for r in rows] == [("year", "a", None, None, 5), ("country", "a", None, None, 5)]
    assert ("format", MONGODB_FORMAT) in rec.calls
    assert ("option", "connection.uri", "made-up") in rec.calls
    assert [c[2] for c in rec.calls if c[:2] == ("option", "collection")] == ["years", "countries"]
