WITH latest AS (
    SELECT url AS job_url, max(page_id) AS page_id,
        regexp_replace(arg_max(html, page_id), '(?is)<script\b.*?</script>|<style\b.*?</style>', '', 'g') AS html
    FROM crawl_pages WHERE kind = 'detail' AND http_status = 200 AND html IS NOT NULL GROUP BY url
), texts AS (
    SELECT job_url, page_id,
        coalesce(regexp_extract_all(html, '(?is)<main\b[^>]*>(.*?)</main>', 1)[1],
                 regexp_extract_all(html, '(?is)<body\b[^>]*>(.*?)</body>', 1)[1], html)
            .regexp_replace('<[^>]+>', ' ', 'g')
            .replace('&nbsp;', ' ').replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .regexp_replace(@space_run, ' ', 'g').trim() AS text
    FROM latest
)
SELECT id AS job_id, page_id, coalesce(length(text) > 100, false) AS refilled,
    if(refilled, text[:8000] || if(length(text) > 8000, '...', ''), job_description) AS job_description
FROM jobs LEFT JOIN texts USING (job_url)
WHERE length(coalesce(jobs.job_description, '')) < 100 OR jobs.job_description LIKE 'Visa sponsorship info:%'
