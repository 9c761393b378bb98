"""Dataset builders, analytics jobs and the whole-build pipeline."""
