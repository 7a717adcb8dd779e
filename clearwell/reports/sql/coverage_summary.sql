SELECT unnest(['Total Rows', 'Unique Sampling Points', 'Unique Tests', 'Unique Types',
               'Unique Units', 'Date Range Start', 'Date Range End', 'Years Covered', 'Mode'])
           AS metric,
       unnest(range(1, 10))::INTEGER AS position,
       unnest([row_count::TEXT, site_count::TEXT, test_count::TEXT, type_count::TEXT,
               unit_count::TEXT, first_date::TEXT, last_date::TEXT,
               (SELECT count(*) FROM rows_per_year)::TEXT, 'FULL']) AS metric_value
FROM qa_overview
