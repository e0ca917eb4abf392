-- The image sets of both listings, appended without merging.
WITH image_files_eligible AS (
    SELECT l.path, l.modified, l.length, l.imagebytes, regexp_extract(l.path, '[^/]*$') AS filename,
           s.folder, s.rank
    FROM image_files l JOIN image_sources s ON regexp_extract(l.path, '^(.*)/[^/]*$', 1) = rtrim(s.location, '/')
    WHERE l.length > 0
), image_files_set AS (
    SELECT filename, imagebytes, folder FROM (
        SELECT *, row_number() OVER (PARTITION BY filename ORDER BY rank, modified DESC, length DESC) AS n
        FROM image_files_eligible
        WHERE filename <> '' AND NOT starts_with(filename, '.') AND NOT starts_with(filename, '_')
    ) WHERE n = 1
), image_arrivals_eligible AS (
    SELECT l.path, l.modified, l.length, l.imagebytes, regexp_extract(l.path, '[^/]*$') AS filename,
           s.folder, s.rank
    FROM image_arrivals l JOIN image_sources s ON regexp_extract(l.path, '^(.*)/[^/]*$', 1) = rtrim(s.location, '/')
    WHERE l.length > 0
), image_arrivals_set AS (
    SELECT filename, imagebytes, folder FROM (
        SELECT *, row_number() OVER (PARTITION BY filename ORDER BY rank, modified DESC, length DESC) AS n
        FROM image_arrivals_eligible
        WHERE filename <> '' AND NOT starts_with(filename, '.') AND NOT starts_with(filename, '_')
    ) WHERE n = 1
)
SELECT filename, imagebytes FROM image_files_set UNION ALL SELECT filename, imagebytes FROM image_arrivals_set
