-- uses: flatten_top_lists
SELECT time_range, rank, count(*) AS lists FROM flatten_top_lists GROUP BY ALL
