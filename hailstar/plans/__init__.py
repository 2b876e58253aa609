"""Multi-step jobs: warehouse builds and refreshes, and the pipeline from source files to CSV."""
