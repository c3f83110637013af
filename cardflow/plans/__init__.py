"""Multi-step jobs: layer builds, per-batch merges, gold refreshes and scheduled runs."""
