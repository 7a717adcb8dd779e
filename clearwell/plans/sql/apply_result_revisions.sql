-- raw_rows := revised_rows
SELECT * FROM build_full_dataset
