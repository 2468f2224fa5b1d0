"""The input tables and their current schemas.

Tables are always read with the schema declared here. Files written before a column was introduced
yield nulls for it. Only recursive structs, whose depth is not known in advance, have their type inferred.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.filesystem import FileSystem
from hireloom.operators.grouping import join_null_safe
from hireloom.session import apply_query_defaults
from hireloom.sources.layout import Layout, ScanFilter, read_folders
from hireloom.sources.manifest import Location, Manifest


@dataclass(frozen=True)
class Table:
    """A named Parquet table.

    ``key`` is the primary key of tables that support updates. ``tree`` names a struct column that may be nested
    deeper than declared. If ``is_optional`` is set, a missing input table is treated as empty. ``layout`` applies
    only to data written by this library; input files may be in any order.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    tree: str | None = None
    is_optional: bool = False
    layout: Layout = Layout()

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.ddl)
        }

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a folder of Parquet tables, or its latest snapshot if the folder is a store."""
        return self.scan(
            spark, **self.location(Manifest.latest(spark, str(data_dir), str(data_dir)))
        )

    def location(self, manifest: Manifest) -> Location:
        has_input_path = manifest.data_dir is not None and self in INPUT_TABLES
        default_location = {
            "folders": [self.path(manifest.data_dir)] if has_input_path else [],
            "updates": [],
        }
        return manifest.tables.get(self.name, default_location)

    def scan(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        updates: Sequence[str] = (),
        narrowed: ScanFilter = ScanFilter(),
    ) -> DataFrame:
        """Read ``folders`` and merge ``updates`` in order, applying the ``narrowed`` filter to each layer first."""
        apply_query_defaults(spark)
        if self.is_optional:
            folders = [
                folder for folder in folders if FileSystem(spark, folder).exists(folder)
            ]
        layers = [narrowed.folders(folders), *([folder] for folder in updates)]
        return self.overlay([self._layer(spark, layer, narrowed) for layer in layers])

    def write(self, df: DataFrame, root: str, n_buckets: int = 1) -> list[str]:
        """Write ``df`` with this table's schema and layout to new folders under ``root``, and return their paths."""
        return self.layout.write(self.conform(df), f"{root}/{self.name}", n_buckets)

    def overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Union the layers, dropping rows whose key also appears in a later layer."""
        current_dfs = [layers[-1]]
        for next_index, df in enumerate(layers[:-1], 1):
            later_keys = reduce(
                DataFrame.union,
                [layer.select(*self.key) for layer in layers[next_index:]],
            )
            current_dfs.append(join_null_safe(df, later_keys, self.key, "left_anti"))
        return reduce(DataFrame.unionByName, current_dfs)

    def _layer(
        self, spark: SparkSession, folders: Sequence[str], narrowed: ScanFilter
    ) -> DataFrame:
        if not folders:
            return self.empty(spark)
        scans = (
            read_folders(spark, self.ddl, folders)
            if self.tree is None
            else [self._with_tree(spark, folders)]
        )
        # Partition columns come last and are only needed for partition pruning.
        filtered_scans = [
            (narrowed.rows(df), df.columns[len(self.types) :]) for df in scans
        ]
        return reduce(
            DataFrame.union,
            [
                df.drop(*partition_cols) if partition_cols else df
                for df, partition_cols in filtered_scans
            ],
        )

    def _with_tree(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        file_schema = spark.read.option("mergeSchema", True).parquet(*folders).schema
        tree_fields = [
            field
            for field in file_schema
            if field.name == self.tree and isinstance(field.dataType, StructType)
        ]
        fields = [
            tree_fields[0] if tree_fields and field.name == self.tree else field
            for field in StructType.fromDDL(self.ddl)
        ]
        return spark.read.schema(StructType(fields)).parquet(*folders)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema, dropping extra columns and filling missing ones with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {sql_type}) AS `{name}`"
                for name, sql_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that Catalyst recognizes as empty, so joins with it can be optimized away."""
        return self.conform(spark.range(1)).filter("false")


JOBS = Table(
    "jobs",
    """id STRING, source STRING, source_job_id STRING, title STRING, employer STRING, job_url STRING,
    application_link STRING, location STRING, salary STRING, salary_min_amount DOUBLE,
    salary_max_amount DOUBLE, salary_currency STRING, salary_interval STRING, job_type STRING,
    job_function STRING, job_description STRING, skills STRING, tailored_skills STRING,
    is_remote BOOLEAN, date_posted STRING, deadline STRING, status STRING, outcome STRING,
    closed_at BIGINT, suitability_score DOUBLE, discovered_at STRING, processed_at STRING,
    applied_at STRING, updated_at STRING,
    tasks ARRAY<STRUCT<id: STRING, type: STRING, title: STRING, due_date: BIGINT, is_completed: BOOLEAN>>,
    disciplines STRING, degree_required STRING, starting STRING, emails STRING, details STRING,
    suitability_reason STRING, sponsor_match_score INT, sponsor_names ARRAY<STRING>,
    tailored_headline STRING, tailored_summary STRING, selected_project_ids ARRAY<STRING>""",
    key=("id",),
    layout=Layout(("id", "job_url")),
)

STAGE_EVENTS = Table(
    "stage_events",
    """id STRING, application_id STRING, title STRING, group_id STRING, to_stage STRING,
    occurred_at BIGINT, metadata STRING, outcome STRING, from_stage STRING, request_seq BIGINT""",
    key=("id",),
    layout=Layout(("application_id", "id")),
)

FEED_RECORDS = Table(
    "feed_records",
    "seq BIGINT, run_id STRING, feed STRING, search_term STRING, fetched_at TIMESTAMP, payload STRING",
)

CRAWL_PAGES = Table(
    "crawl_pages",
    """page_id BIGINT, source STRING, kind STRING, search_term STRING, url STRING,
    fetched_at TIMESTAMP, http_status INT, html STRING""",
)

SPONSOR_LINES = Table(
    "sponsor_lines",
    "line_id BIGINT, provider_id STRING, country_key STRING, downloaded_at TIMESTAMP, line_no INT, line STRING",
)

RESUMES = Table(
    "resumes", "resume_id BIGINT, job_id STRING, rendered_at TIMESTAMP, document STRING"
)

TRACER_LINKS = Table(
    "tracer_links",
    """id STRING, token STRING, job_id STRING, source_path STRING, source_label STRING,
    destination_url STRING, is_active BOOLEAN, created_at STRING, updated_at STRING,
    destination_url_hash STRING""",
    key=("id",),
    layout=Layout(("token",)),
)

LINK_HITS = Table(
    "link_hits",
    "token STRING, clicked_at BIGINT, request_id STRING, ip STRING, user_agent STRING, referrer STRING",
)

INBOX_MESSAGES = Table(
    "inbox_messages",
    """id STRING, provider STRING, account_key STRING, external_message_id STRING, sync_run_id STRING,
    from_address STRING, sender_name STRING, subject STRING, snippet STRING, received_at BIGINT,
    classification_label STRING, relevance_llm_score DOUBLE, match_confidence INT, message_type STRING,
    stage_event_payload STRING, processing_status STRING, review_status STRING, matched_job_id STRING,
    decided_at BIGINT""",
    key=("id",),
    layout=Layout(("external_message_id", "id")),
)

MAIL_FETCHES = Table(
    "mail_fetches",
    """seq BIGINT, sync_run_id STRING, provider STRING, account_key STRING, external_message_id STRING,
    fetched_at TIMESTAMP, headers ARRAY<STRUCT<name: STRING, value: STRING>>, snippet STRING,
    payload STRUCT<mime_type: STRING, data: STRING, children: ARRAY<
        STRUCT<mime_type: STRING, data: STRING, children: ARRAY<STRUCT<mime_type: STRING, data: STRING>>>>>,
    router STRUCT<job_id: STRING, confidence: DOUBLE, stage_target: STRING, is_relevant: BOOLEAN>""",
    tree="payload",
)

CHAT_MESSAGES = Table(
    "chat_messages",
    """id STRING, thread_id STRING, job_id STRING, thread_title STRING, role STRING, content STRING,
    status STRING, version INT, replaces_message_id STRING, parent_message_id STRING,
    active_child_id STRING, is_active_root BOOLEAN, created_at STRING, run_status STRING,
    run_started_at BIGINT, run_error_code STRING""",
    key=("id",),
)

APP_LOG = Table(
    "app_log",
    "seq BIGINT, logged_at TIMESTAMP, kind STRING, name STRING, actor STRING, target_id STRING, payload STRING",
)

PROFILES = Table(
    "profiles",
    "profile_id BIGINT, updated_at TIMESTAMP, document STRING",
    is_optional=True,
)

JOB_PROFILES = Table(
    "job_profiles", "job_id STRING, profile_id BIGINT", is_optional=True
)

INPUT_TABLES = (
    JOBS,
    STAGE_EVENTS,
    FEED_RECORDS,
    CRAWL_PAGES,
    SPONSOR_LINES,
    RESUMES,
    TRACER_LINKS,
    LINK_HITS,
    INBOX_MESSAGES,
    MAIL_FETCHES,
    CHAT_MESSAGES,
    APP_LOG,
    PROFILES,
    JOB_PROFILES,
)
