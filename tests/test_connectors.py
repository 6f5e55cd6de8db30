"""Option builders of the Kafka and JDBC connectors (no broker or database is contacted)."""
from towerflow.sources.topic import kafka_options


def test_kafka_options():
    options = kafka_options("broker:9092", "devices", max_offsets_per_trigger=1000, min_partitions=64)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "devices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
