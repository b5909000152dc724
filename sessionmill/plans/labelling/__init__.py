"""Label whole sessions with a caller-supplied language model.

Records are aggregated into `digests`, pending digests are batched into `prompts` and sent to a
`model`, and its `replies` are parsed and stored as `labels`. `run` orchestrates the pipeline and
resumes after an interruption. `rates` reports on the labels, and `requeue` invalidates those whose
conversation has changed.
"""
