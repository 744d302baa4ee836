"""Multi-table orchestration: dependency ordering, progress tracking and the end-to-end refresh."""
