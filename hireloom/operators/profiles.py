"""Parse master resumes once per candidate, regardless of how many jobs were collected for them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.payloads import (
    ANY,
    as_string,
    transform_non_null,
    fields,
    parse_payload,
)
from hireloom.functions.sql import with_columns_no_pushdown, select_columns, struct_of
from hireloom.operators.resumes import with_language

_PROFILE_SCHEMA = fields(
    basics=fields("summary"),
    sections=fields(
        summary=fields("content"), skills=fields(items=[fields("name", keywords=[ANY])])
    ),
)
SKILL_GROUPS_TYPE = "ARRAY<STRUCT<name: STRING, keywords: ARRAY<STRING>>>"


def parse_profiles(
    profiles: DataFrame, manual_language: str | None = None
) -> DataFrame:
    """Return each profile's ``document`` with its ``is_usable`` flag, ``language``, ``skill_groups`` and ``summaries``.

    A document is usable if ``basics`` and ``sections`` are both objects. ``summaries`` holds
    ``sections.summary.content`` followed by ``basics.summary``, either of which may be null.
    """
    keywords = f"coalesce({transform_non_null('item.keywords', as_string('element'))}, array())"
    skill_group = struct_of(
        name=f"coalesce({as_string('item.name')}, '')", keywords=keywords
    )
    return select_columns(
        with_columns_no_pushdown(
            with_language(profiles, manual_language),
            profile=parse_payload("document", _PROFILE_SCHEMA),
        ),
        "profile_id document language",
        is_usable="profile.basics IS NOT NULL AND profile.sections IS NOT NULL",
        skill_groups=f"coalesce(transform(array_compact(profile.sections.skills.items), item -> {skill_group}), array())",
        summaries=f"array({as_string('profile.sections.summary.content')}, {as_string('profile.basics.summary')})",
    )
