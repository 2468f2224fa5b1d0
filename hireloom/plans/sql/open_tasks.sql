SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY task.due_date NULLS FIRST, place)::INT AS rank,
    task.id AS task_id, task.type AS task_type, task.title AS title, task.due_date AS due_date
FROM (SELECT id AS job_id, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS place FROM jobs)
WHERE NOT task.is_completed
