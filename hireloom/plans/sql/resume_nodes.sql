SELECT resume_id, job_id, node.fullkey[3:] AS path, node.key, node.type, node.value
FROM (SELECT * FROM resumes WHERE json_valid(document)), json_tree(document) AS node
