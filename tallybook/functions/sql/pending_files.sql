SELECT file_name, file_name[:-9] AS stem, size_bytes, landed_at FROM landing_files
WHERE ends_with(file_name, '.json.gz')
  AND file_name[:-9] NOT IN (SELECT regexp_replace(done.file_name, '\.[^.]*$', '') FROM archive_files AS done)
