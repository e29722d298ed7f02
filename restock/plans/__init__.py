"""Composed jobs: the analysis run, grocery conversion and incremental refresh."""
