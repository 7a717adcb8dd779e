"""End-to-end jobs that build and update a dataset and its reports."""
