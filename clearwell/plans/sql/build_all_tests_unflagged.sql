-- selected_records := project_raw_columns
SELECT * EXCLUDE outlier_flag FROM build_full_dataset
