SELECT
    path,
    coalesce(
        [
            parts[i] FOR i IN range(2, len(parts)) IF parts[i - 1] = 'projects' AND parts[i] <> ''
        ][-1],
        path
    ) AS project
FROM (SELECT DISTINCT path, split(path, '/') AS parts FROM raw_records)
