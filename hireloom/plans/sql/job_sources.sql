WITH boards(place, source, label) AS (
    VALUES (1, 'gradcracker', 'Gradcracker'), (2, 'indeed', 'Indeed'), (3, 'linkedin', 'LinkedIn'),
        (4, 'glassdoor', 'Glassdoor'), (5, 'ukvisajobs', 'UK Visa Jobs'), (6, 'adzuna', 'Adzuna'),
        (7, 'hiringcafe', 'Hiring Cafe'), (8, 'startupjobs', 'startup.jobs'), (9, 'saramin', '사람인 (Saramin)'),
        (10, 'wanted', '원티드 (Wanted)'), (11, 'jumpit', '점핏 (Jumpit)'), (12, 'jobkorea', '잡코리아 (JobKorea)'),
        (13, 'albamon', '알바몬 (Albamon)'), (14, 'peoplenjob', '피플앤잡 (PeopleNJob)'),
        (15, 'albacheon', '알바천국 (Albacheon)'), (16, 'kowork', '코워크 (Kowork)'), (17, 'klik', '클릭잡 (Klik)'),
        (18, 'manual', 'Manual')
)
SELECT source, label, row_number() OVER (ORDER BY place)::INT AS rank, count(*) AS job_count
FROM jobs JOIN boards USING (source) GROUP BY source, label, place
