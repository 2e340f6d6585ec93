-- After the final run the landed results equal the raw results table.
SELECT * FROM collect_results
