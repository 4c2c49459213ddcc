"""The streaming layer: Structured Streaming jobs over payment events.

Every ``start_...`` function returns its running query. By default the query processes all available
data and stops; with ``every="10 seconds"`` it keeps running at that trigger interval. Checkpoints
are stored in the table's folder.

Jobs that must count arbitrarily late events can't use a watermark. To avoid unbounded growth of
Spark's state store, they keep their state in date-partitioned tables and read only the partitions
affected by each micro-batch.
"""
