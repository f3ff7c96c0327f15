"""Streaming jobs: edit requests and reviews applied per micro-batch, resumable after a stop."""
