"""Structured Streaming jobs: bronze ingestion, silver refinement, incremental history
and the live scoreboard. All are restartable from their checkpoints."""
