WITH waiting AS (
    SELECT id, title, job_description, salary FROM @timed_jobs WHERE status = 'discovered' AND known_score IS NULL
)
SELECT id AS job_id, method, penalised, score, status FROM @scores_of_waiting
