list_transform([
    ['typescript', 'react', 'node', 'python', 'web', 'frontend', 'backend', 'fullstack', 'software', 'engineer', 'developer'],
    ['senior', '5+ years', '10+ years', 'principal', 'staff', 'manager']],
    lambda words: len([word FOR word IN words IF contains(lower(title), word) OR contains(lower(job_description), word)])::INT)
