"""Incremental jobs on Structured Streaming: file ingest, first-wins silver, latest-wins
merge and running monthly totals. Progress and state live in checkpoint folders, so a
stopped job resumes without losing or repeating input."""

#: File sources otherwise skip files much older than the newest one seen. Copied files keep
#: their old timestamps, so no age is too old here.
ANY_AGE = "36500d"
