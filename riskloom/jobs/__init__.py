"""End-to-end jobs that read the raw tables, publish output files and save a model."""
