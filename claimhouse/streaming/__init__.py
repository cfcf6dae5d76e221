"""Streaming jobs that update tables as Bronze files arrive, using checkpoints instead of load watermarks."""
