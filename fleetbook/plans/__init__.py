"""Multi-step jobs: the inventory pipeline, snapshots and whole-job entry points."""
