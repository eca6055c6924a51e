"""End-to-end jobs: ready-made queries over a data folder, and jobs that write tables."""
