"""topictally: message-topic counting and routing on Spark DataFrames.

Records of a message topic (key, value, topic, partition, offset, timestamp) are
read from Parquet topic tables or a broker, decoded, tokenized and counted per
window, cumulatively and per record; messages are appended to keyed lists, and
consumer positions are tracked so that jobs resume where they stopped.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
