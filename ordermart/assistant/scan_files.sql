-- The non-empty uploads with a supported extension.
SELECT upload_id, message_id, pos, file_name,
       lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS ext,
       CASE WHEN ext IN ('csv', 'pdf') THEN ext
            WHEN ext IN ('xlsx', 'xls') THEN 'workbook'
            WHEN ext = 'docx' THEN 'word' END AS kind,
       octet_length(file_bytes) AS n_bytes
FROM uploaded_files
WHERE kind IS NOT NULL AND n_bytes > 0
