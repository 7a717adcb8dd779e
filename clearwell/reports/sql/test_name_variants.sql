SELECT test, raw_count, first_value(test) OVER (same ORDER BY raw_count DESC, test) AS usual_test,
       (sum(raw_count) OVER same)::BIGINT AS group_count
FROM raw_test_counts
WINDOW same AS (PARTITION BY translate(regexp_replace(test, '[[:space:]\x85\pZ]', '', 'g'),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
QUALIFY count(*) OVER same > 1
