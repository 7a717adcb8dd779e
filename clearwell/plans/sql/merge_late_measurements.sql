-- raw_rows := original_and_late_rows
SELECT * FROM build_full_dataset
