"""Structured Streaming jobs that keep reports current while responses arrive.

The export is read as a file stream. A log of narrow rows notes what each
micro-batch changed: what a response's new version adds to the reports, and what
the version it replaces had added. Copies and late older versions change
nothing. Each micro-batch folds its changes into a small report table that is
published as a new version, named after the micro-batch, so a replayed batch is
a no-op.
"""
