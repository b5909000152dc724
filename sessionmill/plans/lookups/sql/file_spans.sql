-- uses: records
SELECT path, min(ts) AS started, max(ts) AS ended FROM records GROUP BY ALL
