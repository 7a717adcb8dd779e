WITH years AS (
    SELECT test, source_year, list(result) AS results FROM analysis_readings GROUP BY ALL
)
SELECT this.test, this.source_year, len(this.results) AS row_count,
       len(last.results) AS previous_count,
       list_max([
           abs(len([v FOR v IN this.results IF v <= x]) / len(this.results)
               - len([v FOR v IN last.results IF v <= x]) / len(last.results))
           FOR x IN list_distinct(this.results || last.results)]) AS distance
FROM years AS this
JOIN years AS last ON last.test = this.test AND last.source_year = this.source_year - 1
