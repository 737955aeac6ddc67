"""Top-k search of a candidate table for each row of a query table, without materializing the cross join.

Candidates are partitioned into shards of bounded size (``shards``). Each task holds one shard's index and scores the
queries that Spark routes to it, emitting only the top matches as rows. Every search returns ``query_id``,
``item_id``, ``score`` and ``rank``. Scores are compared to nine decimals, with ties broken by ascending ``item_id``.
"""
