SELECT record_id, test FROM project_raw_columns WHERE list_contains({{PANEL_TESTS}}, test)
