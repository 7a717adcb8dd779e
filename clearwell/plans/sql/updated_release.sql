-- raw_rows := revised_and_late_rows
SELECT * FROM build_full_dataset
