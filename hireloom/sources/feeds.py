"""Mappings from each job board's raw JSON to the common listing schema.

Feeds are declarative: a record schema and one SQL expression per listing column. To add a
board, declare another ``Feed`` and pass it along with ``BOARD_FEEDS``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from hireloom.functions.payloads import (
    ANY,
    Shape,
    as_boolean,
    as_string,
    transform_non_null,
    fields,
    loose_boolean,
    loose_number,
    loose_text,
    parse_payload,
    plain_text,
    cast_variant,
)
from hireloom.functions.salary import format_gbp_salary, format_salary_range
from hireloom.functions.sql import array_of, let, literal, only
from hireloom.functions.text import (
    collapse_whitespace,
    regex_extract,
    non_blank,
    non_empty,
)
from hireloom.functions.times import to_utc_date
from hireloom.vocabulary import KOREAN_BOARDS

LISTING_TYPES = {
    **dict.fromkeys(
        """source source_job_id job_url title employer location salary job_description job_type job_function
        application_link skills date_posted deadline disciplines degree_required starting emails
        salary_currency salary_interval details""".split(),
        "STRING",
    ),
    "salary_min_amount": "DOUBLE",
    "salary_max_amount": "DOUBLE",
    "is_remote": "BOOLEAN",
}


@dataclass(frozen=True)
class Feed:
    """Payload format and column mapping for a job board.

    ``items`` parses the ``payload`` column into an array of records, or null if it is malformed.
    ``columns`` maps listing columns to expressions over one record, named ``item``; a record without
    ``source`` or ``job_url`` is not a valid listing. Listings within a run are deduplicated on the first non-null
    column of ``repeat_key``; an empty key disables deduplication. ``boards`` lists every ``source`` the feed
    can produce, so that runs for other boards can skip it; leave it empty if unknown.
    """

    name: str
    items: str
    columns: Mapping[str, str]
    repeat_key: tuple[str, ...] = ("job_url",)
    unknown_employer: str = "Unknown Employer"
    boards: tuple[str, ...] = ()


def parse_single_record(schema: Shape) -> str:
    """Build the ``Feed.items`` expression for payloads that contain a single record."""
    return let(
        "record",
        parse_payload("payload", schema),
        "if(record IS NULL, NULL, array(record))",
    )


def map_columns(parser: Callable[[str], str], /, **paths: str) -> dict[str, str]:
    """Build ``Feed.columns`` entries that share a parser. Space-separated paths are coalesced in order."""
    return {
        column: f"coalesce({', '.join(parser(f'item.{path}') for path in candidate_paths.split())})"
        for column, candidate_paths in paths.items()
    }


def _join_texts(array_expr: str, separator: str = ", ") -> str:
    return non_empty(f"array_join({array_expr}, {literal(separator)})")


def _collapse_column_whitespace(columns: Mapping[str, str]) -> dict[str, str]:
    return {
        column: non_empty(collapse_whitespace(expr)) for column, expr in columns.items()
    }


_BOARD_DEDUP_KEYS = ("source_job_id", "job_url")

_GENERAL_BOARDS = ("indeed", "linkedin", "glassdoor", "gradcracker")
# Optional role and company fields in the general feed, stored together as one JSON object.
_DETAIL_FIELDS = (
    "job_level",
    "listing_type",
    "experience_range",
    "vacancy_count",
    "work_from_home_type",
    "salary_source",
    "company_url",
    "company_url_direct",
    "company_logo",
    "company_industry",
    "company_description",
    "company_addresses",
    "company_num_employees",
    "company_revenue",
    "company_rating",
    "company_reviews_count",
)


def _details_json_expr() -> str:
    values = f"transform(array({', '.join(f'item.{key}' for key in _DETAIL_FIELDS)}), text -> {non_blank('text')})"
    details = f"map_filter(map_from_arrays({array_of(_DETAIL_FIELDS)}, {values}), (key, text) -> text IS NOT NULL)"
    return let("given", details, "if(size(given) > 0, to_json(given), NULL)")


GENERAL = Feed(
    "general",
    parse_single_record(
        fields(
            """site id job_url job_url_direct title company location description date_posted job_type
            job_function min_amount max_amount currency interval is_remote""",
            emails="STRING",
            skills="STRING",
            **dict.fromkeys(_DETAIL_FIELDS, "STRING"),
        )
    ),
    {
        "source": only(f"lower({loose_text('item.site')})", _GENERAL_BOARDS),
        **map_columns(
            loose_text,
            source_job_id="id",
            job_url="job_url",
            title="title",
            employer="company",
            location="location",
            job_description="description",
            job_type="job_type",
            job_function="job_function",
            date_posted="date_posted",
            application_link="job_url_direct job_url",
            salary_currency="currency",
            salary_interval="interval",
        ),
        **map_columns(
            loose_number, salary_min_amount="min_amount", salary_max_amount="max_amount"
        ),
        **map_columns(non_blank, skills="skills", emails="emails"),
        "details": _details_json_expr(),
        "is_remote": loose_boolean("item.is_remote"),
        "salary": format_salary_range(
            loose_number("item.min_amount"),
            loose_number("item.max_amount"),
            loose_text("item.currency"),
            loose_text("item.interval"),
        ),
    },
    boards=_GENERAL_BOARDS,
)

ADZUNA = Feed(
    "adzuna",
    parse_single_record(
        fields(
            "id title description created redirect_url salary_min salary_max contract_time contract_type",
            company=fields("display_name"),
            location=fields("display_name"),
        )
    ),
    {
        "source": "'adzuna'",
        **map_columns(
            loose_text,
            source_job_id="id",
            job_url="redirect_url",
            application_link="redirect_url",
            title="title",
            employer="company.display_name",
            location="location.display_name",
            job_description="description",
            date_posted="created",
        ),
        "job_type": _join_texts(
            f"array({loose_text('item.contract_type')}, {loose_text('item.contract_time')})",
            " / ",
        ),
        "salary": format_salary_range(
            loose_number("item.salary_min"), loose_number("item.salary_max")
        ),
    },
    repeat_key=_BOARD_DEDUP_KEYS,
    boards=("adzuna",),
)

_CAFE_RESULTS_SCHEMA = [
    fields(
        "id objectID original_source_id requisition_id apply_url",
        job_information=fields(
            "title job_title_raw description", company_info=fields("name")
        ),
        v5_processed_job_data=fields(
            """core_job_title company_name formatted_workplace_location yearly_min_compensation
            yearly_max_compensation listed_compensation_currency listed_compensation_frequency
            estimated_publish_date""",
            workplace_cities=[ANY],
            workplace_states=[ANY],
            workplace_countries=[ANY],
            commitment=[ANY],
        ),
    )
]
_CAFE_DATA_PATH = "item.v5_processed_job_data"
_CAFE_LOCATIONS = [
    loose_text(f"{_CAFE_DATA_PATH}.formatted_workplace_location"),
    *(
        f"get({transform_non_null(f'{_CAFE_DATA_PATH}.workplace_{geo_level}', loose_text('element'))}, 0)"
        for geo_level in ("cities", "states", "countries")
    ),
]

HIRING_CAFE = Feed(
    "hiringcafe",
    let(
        "page",
        parse_payload("payload", ANY),
        f"coalesce({cast_variant('page', _CAFE_RESULTS_SCHEMA)}, {cast_variant('page', fields(results=_CAFE_RESULTS_SCHEMA))}.results)",
    ),
    {
        "source": "'hiringcafe'",
        **map_columns(
            loose_text,
            source_job_id="id objectID original_source_id requisition_id",
            job_url="apply_url",
            application_link="apply_url",
            title="job_information.title job_information.job_title_raw v5_processed_job_data.core_job_title",
            employer="job_information.company_info.name v5_processed_job_data.company_name",
            job_description="job_information.description",
            date_posted="v5_processed_job_data.estimated_publish_date",
        ),
        "location": f"coalesce({', '.join(_CAFE_LOCATIONS)})",
        "job_type": _join_texts(
            transform_non_null(f"{_CAFE_DATA_PATH}.commitment", loose_text("element"))
        ),
        "salary": format_salary_range(
            loose_number(f"{_CAFE_DATA_PATH}.yearly_min_compensation"),
            loose_number(f"{_CAFE_DATA_PATH}.yearly_max_compensation"),
            loose_text(f"{_CAFE_DATA_PATH}.listed_compensation_currency"),
            f"coalesce({loose_text(f'{_CAFE_DATA_PATH}.listed_compensation_frequency')}, 'Yearly')",
        ),
    },
    repeat_key=_BOARD_DEDUP_KEYS,
    boards=("hiringcafe",),
)

# Maps the visa board's yes/no flags to the phrases used in the fallback job description.
_VISA_FLAGS = {
    "visa_acceptance": "Visa acceptance: Yes",
    "applicants_outside_uk": "Accepts applicants outside UK",
    "likely_to_sponsor": "Likely to sponsor",
    "definitely_sponsored": "Definitely sponsored",
    "new_entrant": "New entrant friendly",
    "student_graduate": "Student/Graduate friendly",
}
VISA_STUB_PREFIX = "Visa sponsorship info:"
_VISA_PHRASES = ", ".join(
    f"if(lower(string(item.{flag})) = 'yes', {literal(phrase)}, NULL)"
    for flag, phrase in _VISA_FLAGS.items()
)

UK_VISA = Feed(
    "ukvisa",
    parse_single_record(
        fields(
            """id title company_name job_link city job_expire min_salary max_salary salary_interval
            created_date description degree_requirement job_type""",
            **dict.fromkeys(_VISA_FLAGS, ANY),
        )
    ),
    {
        "source": "'ukvisajobs'",
        **map_columns(
            plain_text,
            source_job_id="id",
            job_url="job_link",
            application_link="job_link",
            title="title",
            employer="company_name",
            location="city",
            job_type="job_type",
            deadline="job_expire",
            date_posted="created_date",
            degree_required="degree_requirement",
        ),
        "salary": format_gbp_salary(
            loose_number("item.min_salary"),
            loose_number("item.max_salary"),
            plain_text("item.salary_interval"),
        ),
        "job_description": (
            f"coalesce({plain_text('item.description')}, '{VISA_STUB_PREFIX} ' || {_join_texts(f'array({_VISA_PHRASES})')})"
        ),
    },
    repeat_key=_BOARD_DEDUP_KEYS,
    boards=("ukvisajobs",),
)

_CRAWLED_RECORD = parse_single_record(
    fields(
        """title employer url jobUrl applicationLink disciplines deadline salary location degreeRequired
        starting jobDescription"""
    )
)
_CRAWLED_COLUMNS = map_columns(
    plain_text,
    title="title",
    employer="employer",
    location="location",
    salary="salary",
    deadline="deadline",
    degree_required="degreeRequired",
    starting="starting",
    job_description="jobDescription",
)

STARTUP = Feed(
    "startup",
    _CRAWLED_RECORD,
    {
        "source": "'startupjobs'",
        **_CRAWLED_COLUMNS,
        **map_columns(
            plain_text,
            job_url="jobUrl",
            application_link="applicationLink jobUrl",
            disciplines="disciplines",
        ),
        # The board appends the contract type to the disciplines field: "Engineering | Full-Time".
        "job_type": let(
            "pieces",
            transform_non_null(
                f"split({as_string('item.disciplines')}, '[|]')", non_blank("element")
            ),
            "if(size(pieces) >= 2, element_at(pieces, -1), NULL)",
        ),
        "is_remote": f"contains(lower({plain_text('item.location')}), 'remote')",
    },
    boards=("startupjobs",),
)

GRADCRACKER = Feed(
    "gradcracker",
    _CRAWLED_RECORD,
    {
        "source": "'gradcracker'",
        **_CRAWLED_COLUMNS,
        **map_columns(
            plain_text, job_url="url jobUrl", application_link="applicationLink"
        ),
        "disciplines": f"""coalesce({as_string("item.disciplines")},
            array_join({transform_non_null(cast_variant("item.disciplines", [ANY]), as_string("element"))}, ', '))""",
    },
    repeat_key=(),
    boards=("gradcracker",),
)

KOREAN = Feed(
    "korean",
    parse_single_record(
        fields(
            """site id job_url title company location salary date_posted deadline description job_type
            is_remote skills"""
        )
    ),
    {
        "source": only(loose_text("item.site"), KOREAN_BOARDS),
        **map_columns(
            loose_text,
            source_job_id="id",
            job_url="job_url",
            application_link="job_url",
            title="title",
            employer="company",
            location="location",
            salary="salary",
            job_description="description",
            job_type="job_type",
            date_posted="date_posted",
            deadline="deadline",
            skills="skills",
        ),
        "is_remote": as_boolean("item.is_remote"),
    },
    unknown_employer="Unknown Company",
    boards=KOREAN_BOARDS,
)

WANTED = Feed(
    "wanted",
    parse_single_record(
        fields(
            "id position due_time",
            company=fields("name"),
            address=fields("location country"),
        )
    ),
    {
        "source": "'wanted'",
        "source_job_id": loose_text("item.id"),
        "job_url": f"'https://wanted.example/wd/' || {loose_text('item.id')}",
        **_collapse_column_whitespace(
            map_columns(
                plain_text,
                title="position",
                employer="company.name",
                location="address.location address.country",
                deadline="due_time",
            )
        ),
    },
    unknown_employer="Unknown Company",
    boards=("wanted",),
)

_ALWAYS_OPEN = "상시채용"

JUMPIT = Feed(
    "jumpit",
    parse_single_record(
        fields(
            "id title companyName alwaysOpen dueDate employType career",
            locations=[ANY],
            techStacks=[fields("title")],
        )
    ),
    {
        "source": "'jumpit'",
        "source_job_id": loose_text("item.id"),
        "job_url": f"'https://jumpit.example/position/' || {loose_text('item.id')}",
        **_collapse_column_whitespace(
            {
                **map_columns(
                    plain_text,
                    title="title",
                    employer="companyName",
                    job_type="employType career",
                ),
                "deadline": f"if({as_boolean('item.alwaysOpen')}, '{_ALWAYS_OPEN}', {plain_text('item.dueDate')})",
            }
        ),
        "location": _join_texts(
            transform_non_null("item.locations", plain_text("element"))
        ),
        "skills": _join_texts(
            transform_non_null("item.techStacks", plain_text("element.title"))
        ),
    },
    unknown_employer="Unknown Company",
    boards=("jumpit",),
)

_POSTING_SECONDS = regex_extract(
    "string(item.`posting-timestamp`)", r"^0*([1-9]\d{0,10})\z"
)

SARAMIN = Feed(
    "saramin",
    parse_single_record(
        fields(
            "id url posting-timestamp expiration-date",
            company=fields(detail=fields("name")),
            position={
                "title": ANY,
                "location": fields("name"),
                "job-type": fields("name"),
            },
            salary=fields("name"),
        )
    ),
    {
        "source": "'saramin'",
        "source_job_id": loose_text("item.id"),
        "job_url": plain_text("item.url"),
        **_collapse_column_whitespace(
            map_columns(
                as_string,
                title="position.title",
                employer="company.detail.name",
                location="position.location.name",
                salary="salary.name",
                job_type="position.`job-type`.name",
                deadline="`expiration-date`",
            )
        ),
        "date_posted": f"string({to_utc_date(f'bigint({_POSTING_SECONDS})')})",
    },
    unknown_employer="Unknown Company",
    boards=("saramin",),
)

BOARD_FEEDS = (
    GENERAL,
    ADZUNA,
    HIRING_CAFE,
    UK_VISA,
    STARTUP,
    GRADCRACKER,
    KOREAN,
    WANTED,
    JUMPIT,
    SARAMIN,
)
