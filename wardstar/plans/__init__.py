"""The jobs: staging, star schema, reports, ingest, loading, recovery and more."""
