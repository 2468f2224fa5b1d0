"""Parse email headers and bodies, filter by relevance and route by classifier response. No rows are aggregated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hireloom.functions.numbers import percent_score, nan_to_null
from hireloom.functions.sql import (
    array_of,
    with_columns,
    with_columns_no_pushdown,
    case_when,
    let,
    literal,
    map_lookup,
    is_in,
    only,
    select_columns,
    struct_of,
)
from hireloom.functions.text import (
    collapse_whitespace,
    contains_any,
    decode_html_entities,
    regex_extract,
    non_blank,
    regex_replace,
    trim_whitespace,
    strip_tags,
)
from hireloom.operators.grouping import join_null_safe
from hireloom.vocabulary import ACTIVE_STATUSES, INTERVIEW_STAGES, STAGE_TARGETS

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_MAIL_DATE = r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d\d:\d\d:\d\d\s+(?:[+-]\d{4}|GMT))\s*(?:\(.*\)\s*)?\z"
_NAME_AND_ADDRESS = r"(?s)^(.*?)<([^>]++)>\z"


def header(name: str) -> str:
    """Return SQL for the value of the first ``name`` header (case-insensitive), or an empty string if absent."""
    return f"coalesce(get(filter(headers, entry -> lower(entry.name) = {literal(name.lower())}), 0).value, '')"


def _parse_mail_date(text: str) -> str:
    """Parse a date like ``Tue, 4 Mar 2025 10:15:00 +0100`` to epoch milliseconds, or null if invalid."""
    month = f"array_position({array_of(_MONTHS)}, lower(part[1]))"
    timestamp = f"try_cast(concat(part[2], '-', {month}, '-', part[0], ' ', part[3], part[4]) AS TIMESTAMP)"
    return let(
        "part",
        rf"split({regex_extract(text, _MAIL_DATE)}, '\\s+')",
        f"unix_millis({timestamp})",
    )


def with_headers(messages: DataFrame) -> DataFrame:
    """Add the sender columns, ``subject`` and ``received_at``, which falls back to the fetch time."""
    raw_headers = with_columns_no_pushdown(
        messages,
        _from=header("From"),
        subject=header("Subject"),
        received_at=f"coalesce({_parse_mail_date(header('Date'))}, unix_millis(fetched_at))",
    )
    address = f"coalesce({regex_extract('_from', _NAME_AND_ADDRESS, 2)}, _from)"
    return with_columns(
        with_columns_no_pushdown(
            raw_headers, from_address=f"lower({trim_whitespace(address)})"
        ),
        sender_name=non_blank(regex_extract("_from", _NAME_AND_ADDRESS, 1)),
        from_domain="if(instr(from_address, '@') > 1, substr(from_address, instr(from_address, '@') + 1), NULL)",
    ).drop("_from")


# Senders and subject phrases typical of recruitment mail, and subject phrases typical of marketing.
RECRUITING_SENDERS = ("careers@", "jobs@", "recruiting@", "talent@")
HIRING_PLATFORM_SENDERS = (
    "@greenhouse.io",
    "@us.greenhouse-mail.io",
    "@myworkday.com",
    "@workdaymail.com",
    "@hire.lever.co",
    "@ashbyhq.com",
    "@smartrecruiters.com",
    "@workablemail.com",
)
RECRUITING_PHRASES = (
    "application",
    "thank you for applying",
    "thanks for applying",
    "interview",
    "assessment",
    "coding challenge",
    "take-home",
    "availability",
    "offer",
    "referral",
    "recruiter",
    "hiring team",
    "regret to inform",
    "not moving forward",
    "not selected",
    "moving forward with other candidates",
    "unable to proceed",
    "position has been filled",
    "hiring freeze",
    "position on hold",
    "withdrawn",
)
MARKETING_PHRASES = (
    "newsletter",
    "webinar",
    "course",
    "discount",
    "event invitation",
    "job search council",
    "matched new opportunities",
)


@dataclass(frozen=True)
class RelevanceFilter:
    """Selects the messages to classify. ``senders`` adds sender patterns, such as ``HIRING_PLATFORM_SENDERS``."""

    max_age_days: int = 90
    senders: Sequence[str] = ()

    def condition(self) -> str:
        """Return the SQL predicate to apply to the output of ``with_headers``."""
        senders = [
            *RECRUITING_SENDERS,
            *(sender.strip().lower() for sender in self.senders if sender.strip()),
        ]
        is_job_related = f"{contains_any('from_address', senders)} OR {contains_any('topic', RECRUITING_PHRASES)}"
        is_marketing = contains_any("topic", MARKETING_PHRASES)
        is_relevant = let(
            "topic", "lower(subject)", f"({is_job_related}) AND NOT {is_marketing}"
        )
        return f"received_at > unix_millis(fetched_at) - {int(self.max_age_days) * 86_400_000}L AND {is_relevant}"


def mime_depth(messages: DataFrame) -> int:
    """Return how many levels of MIME parts the ``payload`` schema allows below the root part."""
    part_type = messages.schema["payload"].dataType
    depth = -1
    while isinstance(part_type, StructType):
        children_type = (
            part_type["children"].dataType if "children" in part_type.names else None
        )
        part_type = getattr(children_type, "elementType", None)
        depth = depth + 1
    return depth


def decode_base64url(data: str) -> str:
    """Decode padded or unpadded URL-safe base64 as UTF-8. Missing or invalid input yields an empty string."""
    standard_base64 = (
        f"replace(replace(trim(TRAILING '=' FROM {data}), '-', '+'), '_', '/')"
    )
    return f"coalesce(try_validate_utf8(string(try_to_binary({standard_base64}, 'base64'))), '')"


def _html_to_text(html: str) -> str:
    text = strip_tags(
        regex_replace(html, r"(?is)<(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*>", "")
    )
    return let(
        "words",
        text,
        f"if(contains(words, '&'), {collapse_whitespace(decode_html_entities('words'))}, words)",
    )


def _part_text(part: str) -> str:
    text = decode_base64url(f"{part}.data")
    return f"""CASE WHEN {part}.mime_type = 'text/html' THEN {_html_to_text(text)}
                    WHEN startswith({part}.mime_type, 'text/') THEN {trim_whitespace(text)} ELSE '' END"""


def _flatten_mime_parts(part: str, remaining_depth: int) -> str:
    """Flatten a MIME part and its descendants, depth first, into an array of ``(mime_type, data)`` structs.

    For ``multipart/alternative``, keep one text alternative, preferring non-blank plain text over HTML.
    """

    def to_struct(node: str) -> str:
        return struct_of(mime_type=f"lower({node}.mime_type)", data=f"{node}.data")

    if not remaining_depth:
        return f"array({to_struct(part)})"
    child = f"child_{remaining_depth}"

    def find_first_child(mime_type: str) -> str:
        children = f"transform({part}.children, {child} -> {to_struct(child)})"
        return f"slice(filter({children}, {child} -> {child}.mime_type = '{mime_type}'), 1, 1)"

    plain_parts = f"filter({find_first_child('text/plain')}, {child} -> {non_blank(decode_base64url(f'{child}.data'))} IS NOT NULL)"
    preferred_part = f"get(concat({plain_parts}, {find_first_child('text/html')}), 0)"
    selected_part = (
        f"if(lower({part}.mime_type) = 'multipart/alternative', {preferred_part}, NULL)"
    )
    descendants = f"flatten(transform({part}.children, {child} -> {_flatten_mime_parts(child, remaining_depth - 1)}))"
    all_parts = f"concat(array({to_struct(part)}), coalesce({descendants}, array()))"
    return let(
        "chosen", selected_part, f"if(chosen IS NULL, {all_parts}, array(chosen))"
    )


_MAX_CLASSIFIER_INPUT_LENGTH = 12000


def with_body(messages: DataFrame) -> DataFrame:
    """Add the plain-text ``body``, its number of distinct text parts (``chunks``) and the ``classifier_input``."""
    distinct_texts = let(
        "keys",
        f"transform(texts, text -> lower({collapse_whitespace('text')}))",
        "filter(texts, (text, place) -> array_position(keys, keys[place]) = place + 1)",
    )
    parts = _flatten_mime_parts("payload", mime_depth(messages))
    texts = f"array_remove(transform({parts}, part -> {_part_text('part')}), '')"
    chunks = let("texts", texts, f"if(size(texts) > 1, {distinct_texts}, texts)")
    bodies = with_columns(
        with_columns_no_pushdown(messages, _chunks=chunks),
        body=r"array_join(_chunks, '\n\n')",
        chunks="size(_chunks)",
    )
    header_lines = [
        f"'{name}: ' || {header(name)}" for name in ("From", "Subject", "Date")
    ]
    full_text = trim_whitespace(
        rf"concat_ws('\n', {', '.join(header_lines)}, 'Body:', body)"
    )
    return with_columns(
        bodies, classifier_input=f"left({full_text}, {_MAX_CLASSIFIER_INPUT_LENGTH})"
    ).drop("_chunks")


# Takes messages (after ``with_headers`` and ``with_body``) and active jobs. Returns ``seq`` and the response in ``router``.
Classifier = Callable[[DataFrame, DataFrame], DataFrame]


def apply_classifier(
    classifier: Classifier, messages: DataFrame, jobs: DataFrame, wanted: str = "true"
) -> DataFrame:
    """Add the classifier's response as ``router`` to the output of ``with_headers``.

    ``router`` is null where classification failed or the row does not match the ``wanted`` predicate.
    """
    unclassified = messages.drop("router")
    responses = classifier(
        with_body(unclassified.filter(wanted)),
        jobs.filter(is_in("status", ACTIVE_STATUSES)),
    )
    return unclassified.join(responses.select("seq", "router"), "seq", "left")


# Minimum confidence to link a message to a job automatically, and to suggest a job for it.
AUTO_LINK_THRESHOLD = 95
SUGGEST_THRESHOLD = 50
# Message type for each stage target.
MESSAGE_TYPES = {
    **dict.fromkeys(("applied", "recruiter_screen"), "update"),
    **dict.fromkeys(("assessment", *INTERVIEW_STAGES), "interview"),
    "offer": "offer",
    **dict.fromkeys(("rejected", "withdrawn", "closed"), "rejection"),
}


def stage_for_target(target: str) -> str:
    """Map a stage target to its destination stage, or null for ``no_change``."""
    return f"if({target} IN ('rejected', 'withdrawn'), 'closed', nullif({target}, 'no_change'))"


def outcome_for_target(target: str) -> str:
    """Map a stage target to its outcome, or null if it has none."""
    return only(target, ("rejected", "withdrawn"))


def with_route(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Validate the classifier response in ``router`` and route each message: auto-link, hold for review or ignore.

    The suggested job is matched only if it is active. The added columns are not meaningful where ``router`` is null.
    """
    active_jobs = select_columns(
        jobs.filter(is_in("status", ACTIVE_STATUSES)),
        suggested_job="id",
        is_active="true",
    )
    validated = with_columns(
        messages,
        suggested_job="router.job_id",
        match_confidence=f"coalesce({percent_score(nan_to_null('router.confidence'))}, 0)",
        stage_target=f"coalesce({only('router.stage_target', STAGE_TARGETS)}, 'no_change')",
    )
    status_conditions = {
        "auto_linked": f"is_active AND match_confidence >= {AUTO_LINK_THRESHOLD}",
        "pending_user": f"match_confidence >= {SUGGEST_THRESHOLD} OR router.is_relevant",
    }
    return with_columns(
        join_null_safe(validated, active_jobs, ["suggested_job"]),
        processing_status=case_when(status_conditions, "ignored"),
        matched_job_id=f"if(is_active AND match_confidence >= {SUGGEST_THRESHOLD}, suggested_job, NULL)",
        message_type=map_lookup("stage_target", MESSAGE_TYPES, "other"),
        to_stage=stage_for_target("stage_target"),
        outcome=outcome_for_target("stage_target"),
    ).drop("suggested_job", "is_active")
