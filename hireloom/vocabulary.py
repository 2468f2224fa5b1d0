"""Enumerated values for the job-search domain."""

import re

JOB_STATUSES = (
    "discovered",
    "processing",
    "ready",
    "applied",
    "in_progress",
    "skipped",
    "expired",
)
APPLICATION_STATUSES = ("applied", "in_progress")
# Statuses of jobs that incoming email can be linked to.
ACTIVE_STATUSES = ("applied", "in_progress", "processing")

SCREENING_STAGES = ("recruiter_screen", "assessment")
INTERVIEW_STAGES = ("hiring_manager_screen", "technical_interview", "onsite")
# Stages that count as a positive response from the employer.
RESPONSE_STAGES = (*SCREENING_STAGES, *INTERVIEW_STAGES, "offer")
STAGES = ("applied", *RESPONSE_STAGES, "closed")
# Transitions an email can indicate: a stage, closure by rejection or withdrawal, or no change.
STAGE_TARGETS = ("no_change", *STAGES, "rejected", "withdrawn")

OUTCOMES = (
    "offer_accepted",
    "offer_declined",
    "rejected",
    "withdrawn",
    "no_response",
    "ghosted",
)

# Job boards with their display labels, in display order.
BOARD_LABELS = {
    "gradcracker": "Gradcracker",
    "indeed": "Indeed",
    "linkedin": "LinkedIn",
    "glassdoor": "Glassdoor",
    "ukvisajobs": "UK Visa Jobs",
    "adzuna": "Adzuna",
    "hiringcafe": "Hiring Cafe",
    "startupjobs": "startup.jobs",
    "saramin": "사람인 (Saramin)",
    "wanted": "원티드 (Wanted)",
    "jumpit": "점핏 (Jumpit)",
    "jobkorea": "잡코리아 (JobKorea)",
    "albamon": "알바몬 (Albamon)",
    "peoplenjob": "피플앤잡 (PeopleNJob)",
    "albacheon": "알바천국 (Albacheon)",
    "kowork": "코워크 (Kowork)",
    "klik": "클릭잡 (Klik)",
    "manual": "Manual",
}
KOREAN_BOARDS = tuple(
    "saramin wanted jumpit jobkorea albamon peoplenjob albacheon kowork klik".split()
)

# Maps alternative country names to their canonical form.
COUNTRY_ALIASES = {
    "uk": "united kingdom",
    "us": "united states",
    "usa": "united states",
    "türkiye": "turkey",
    "czech republic": "czechia",
}


def normalize_place_name(name: str) -> str:
    """Return the canonical lowercase form of a country or city name."""
    key = " ".join(name.lower().split())
    return COUNTRY_ALIASES.get(key, key)


def country_label(name: str) -> str:
    """A country as it is displayed, such as ``United Kingdom`` for ``uk``."""
    key = normalize_place_name(name)
    return (
        "USA/CA"
        if key == "usa/ca"
        else re.sub(r"\b\w", lambda match: match[0].upper(), key)
    )
