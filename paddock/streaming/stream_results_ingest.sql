-- After the whole table has streamed in, the cleaned table equals the batch cleaned results.
SELECT * FROM clean_results
