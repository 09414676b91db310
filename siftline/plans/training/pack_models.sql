WITH members AS (
    SELECT model_dir, rel_path, octet_length(content) AS n_bytes, md5(content) AS md5
    FROM model_files
    WHERE rel_path <> 'metadata.json'
    UNION ALL
    SELECT DISTINCT model_dir, 'metadata.json', NULL, NULL FROM model_files
)
SELECT model_dir, string_split(model_dir, '/')[-1] || '/' || rel_path AS member, n_bytes, md5
FROM members
