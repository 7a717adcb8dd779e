-- selected_records := keep_electrochemistry_panel
SELECT * FROM build_full_dataset
