WITH counts AS (
    SELECT count(DISTINCT job_id) AS applied,
        count(DISTINCT job_id) FILTER (to_stage IN ('recruiter_screen', 'assessment')) AS screening,
        count(DISTINCT job_id) FILTER (to_stage IN ('hiring_manager_screen', 'technical_interview', 'onsite')) AS interview,
        count(DISTINCT job_id) FILTER (to_stage = 'offer') AS offer,
        count(DISTINCT job_id) FILTER ('rejected' IN (outcome, if(json_valid(metadata), metadata, NULL) ->> 'reasonCode')) AS rejected
    FROM @applications LEFT JOIN stage_events ON application_id = job_id
)
SELECT * FROM counts UNPIVOT (applications FOR step IN (applied, screening, interview, offer, rejected))
