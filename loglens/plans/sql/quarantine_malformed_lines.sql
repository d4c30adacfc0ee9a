SELECT log_file, line_no, raw, reason FROM (
    SELECT *, CASE
        WHEN regexp_full_match(raw, '\s*') THEN 'blank'
        WHEN n_fields < 5 THEN 'no_envelope'
        WHEN level NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR') THEN 'bad_level'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(client_id, '[0-9]+') THEN 'bad_client'
        WHEN stage NOT IN ('event_processing', 'data_retrieval', 'api_client', 'retriever', 'crawler') THEN 'bad_stage'
    END AS reason FROM log_lines
) WHERE reason IS NOT NULL
