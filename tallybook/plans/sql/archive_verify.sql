WITH expected AS (
    SELECT * EXCLUDE (fields) FROM @archivable_lines()
), archived AS (
    SELECT source_stem || '.json.gz' AS file_name, date, track_id, page_id, block_id, search_term, position, region,
           platform
    FROM archived_impressions
), missing AS (FROM expected EXCEPT ALL FROM archived), extra AS (FROM archived EXCEPT ALL FROM expected), counts AS (
    SELECT file_name,
           (SELECT count(*) FROM expected WHERE file_name = log.file_name) AS expected_rows,
           (SELECT count(*) FROM archived WHERE file_name = log.file_name) AS archived_rows,
           (SELECT count(*) FROM missing WHERE file_name = log.file_name) AS missing_rows,
           (SELECT count(*) FROM extra WHERE file_name = log.file_name) AS extra_rows
    FROM landing_files AS log ANTI JOIN @pending_files() USING (file_name) WHERE ends_with(file_name, '.json.gz')
)
SELECT *, missing_rows + extra_rows = 0 AS verified FROM counts
