"""Structured Streaming jobs that update their results incrementally.

Each module has two layers. A function such as ``maintain_features`` takes any streaming DataFrame
and returns a writer, on which the caller sets a checkpoint location and a trigger. A ``stream_*``
job runs it over one of the standard tables, replayed as a stream, and returns the stored result.

No stream uses a watermark, so late data is never dropped. Sinks are idempotent: output is keyed by
batch ID, so a micro-batch retried after a failure overwrites its own output. Rerunning a job in
the same ``workdir`` processes the files that arrived since the last run. Stateful jobs take a
``state_partitions`` argument; see :func:`riskloom.session.create_stream_session`.
"""
