WITH typed AS (
    SELECT *,
        floor(number['v5_processed_job_data.yearly_min_compensation'] + 0.5)::BIGINT AS low,
        floor(number['v5_processed_job_data.yearly_max_compensation'] + 0.5)::BIGINT AS high,
        list_transform(['workplace_cities', 'workplace_states', 'workplace_countries', 'commitment'], lambda name:
            list_filter(list_transform(range(json_array_length(item, '$.v5_processed_job_data.' || name)::BIGINT),
                lambda place: loose['v5_processed_job_data.' || name || '[' || place || ']']),
            lambda text: text IS NOT NULL)) AS lists
    FROM @feed_items WHERE feed = 'hiringcafe'
)
SELECT seq, pos, run_id, 'hiringcafe' AS source,
    coalesce(loose['id'], loose['objectID'], loose['original_source_id'], loose['requisition_id']) AS source_job_id,
    loose['apply_url'] AS job_url,
    coalesce(loose['job_information.title'], loose['job_information.job_title_raw'],
        loose['v5_processed_job_data.core_job_title'], 'Unknown Title') AS title,
    coalesce(loose['job_information.company_info.name'], loose['v5_processed_job_data.company_name'],
        'Unknown Employer') AS employer,
    coalesce(loose['v5_processed_job_data.formatted_workplace_location'], lists[1][1], lists[2][1], lists[3][1]) AS location,
    coalesce(loose['v5_processed_job_data.listed_compensation_currency'] || ' ', '')
        || CASE WHEN high IS NULL THEN low || '+' ELSE concat_ws('-', low, high) END
        || ' / ' || coalesce(loose['v5_processed_job_data.listed_compensation_frequency'], 'Yearly') AS salary,
    loose['job_information.description'] AS job_description,
    nullif(array_to_string(lists[4], ', '), '') AS job_type
FROM typed WHERE job_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, coalesce(source_job_id, job_url) ORDER BY seq, pos) = 1
