-- uses: insight_summary
SELECT * FROM insight_summary
