"""Streaming jobs: tables kept current as input files arrive, late rows included."""
