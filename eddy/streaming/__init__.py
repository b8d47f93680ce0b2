"""Structured Streaming versions of the jobs: same operators, state carried between micro-batches."""
