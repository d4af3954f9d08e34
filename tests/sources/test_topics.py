from unittest.mock import Mock, call

from tests.archives import at, make_message_rows
from tests.comparing import assert_rows
from tierflow.sources.topics import MESSAGE_SCHEMA, FolderTopics, KafkaTopics


def test_message_ids_increase_across_writes(spark, frame, tmp_path):
    store = FolderTopics(str(tmp_path))
    assert store.read(spark, "news").isEmpty()
    for text in ("é", "b"):
        store.write(
            frame([(None, text.encode())] * 3, "key binary, value binary"), "news"
        )
    messages = store.read(spark, "news").orderBy("message_id").collect()
    assert "".join(message.value for message in messages) == "ééébbb"
    assert len({message.message_id for message in messages}) == 6


def test_folder_store_supports_point_in_time_reads(spark, frame, tmp_path):
    frame(make_message_rows(["a", "b"]), MESSAGE_SCHEMA).write.parquet(
        str(tmp_path / "news")
    )
    assert_rows(
        FolderTopics(str(tmp_path), published_before=at(1)).read(spark, "news"),
        make_message_rows(["a"]),
    )


def test_kafka_store_reads_from_earliest_offset_and_omits_secrets_from_repr(spark):
    # The broker address and password are dummy values.
    store = KafkaTopics(
        "broker.invalid:9092", {"kafka.sasl.jaas.config": "not-a-password"}
    )
    options = store.read_options(spark, "orders")
    assert (options["subscribe"], options["startingOffsets"]) == ("orders", "earliest")
    assert options["kafka.sasl.jaas.config"] == "not-a-password"
    assert "not-a-password" not in repr(store)


def test_kafka_records_get_unique_ids_in_offset_order(frame):
    records = [(0, 5, at(0), b"b"), (1, 5, at(0), None), (0, 4, at(0), "ä".encode())]
    schema = "partition int, offset bigint, timestamp timestamp_ntz, value binary"
    messages = (
        KafkaTopics.as_messages(frame(records, schema)).orderBy("message_id").collect()
    )
    assert [message.value for message in messages] == ["ä", "b", None]
    assert len({message.message_id for message in messages}) == 3


def test_kafka_store_writes_keys_and_values_with_configured_options():
    mock_df = Mock()
    KafkaTopics("broker.invalid:9092", {"kafka.acks": "all", "topic": "other"}).write(
        mock_df, "orders"
    )
    options = {
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "orders",
    }
    expected = (
        call.select("key", "value")
        .write.format("kafka")
        .options(**options)
        .mode("append")
        .save()
    )
    assert mock_df.mock_calls == expected.call_list()
