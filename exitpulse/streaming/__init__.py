"""Structured Streaming jobs over the post stream and the raw feed.

Each job reads files with a declared schema, processes every micro-batch in
``foreachBatch``, and writes per-batch partial results into tables keyed by
the batch id. The stream's checkpoint records which files each batch read,
so after a restart a batch is either replayed with the same id (replacing
its own partial output) or not at all: nothing is lost or counted twice.
Final results are batch aggregations over the partials, so they do not
depend on how rows are cut into micro-batches, and a late row simply adds to
the bucket of its own event time.
"""
