"""Writers for the clean dataset, reports, and tables that support upserts and deletes."""
