"""Command line: run a named query on a folder of tables, or a job or stream on a store."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from hireloom.catalog import discover_queries, tables
from hireloom.learning import mail_routing
from hireloom.operators.listings import TargetLocation
from hireloom.plans import (
    chats,
    clicks,
    crawl,
    discovery,
    inbox,
    ingest,
    jobs,
    replay,
    resumes,
    sponsors,
    stages,
)
from hireloom.session import build_session, short_lived_steps
from hireloom.sources.store import Store
from hireloom.sources.tables import (
    APP_LOG,
    CRAWL_PAGES,
    FEED_RECORDS,
    JOBS,
    LINK_HITS,
    MAIL_FETCHES,
    SPONSOR_LINES,
)
from hireloom.streaming import clicks as live_clicks
from hireloom.streaming import inbox as live_inbox
from hireloom.streaming import listings as live_listings
from hireloom.streaming import logs as live_logs
from hireloom.streaming import revisions as live_revisions
from hireloom.streaming import stages as live_stages
from hireloom.streaming.runner import run_available_now, read_stream


def _run_discovery(store: Store, options: argparse.Namespace) -> None:
    target = TargetLocation(options.country, options.city, options.block)
    discovery.run_discovery(
        store, discovery.DiscoverySettings(target, options.source), options.take_over
    )


def _import_listings(store: Store, _: argparse.Namespace) -> None:
    ingest.import_listings(
        store, ingest.collect_listings(store.read(FEED_RECORDS)).listings
    )


def _load_clicks(store: Store, options: argparse.Namespace) -> None:
    data_dir = options.data or store.data_dir
    clicks.ingest_clicks(
        store, LINK_HITS.read(store.spark, data_dir), data_dir, options.as_links_stood
    )


BATCH_JOBS = {
    "discover": _run_discovery,
    "cancel-discovery": lambda store, _: discovery.cancel_discovery(store),
    "import-listings": _import_listings,
    "import-manual": lambda store, _: ingest.import_manual_listings(
        store, store.read(FEED_RECORDS)
    ),
    "import-crawl": lambda store, _: crawl.import_crawl(store, store.read(CRAWL_PAGES)),
    "refill-descriptions": lambda store, _: crawl.backfill_job_descriptions(store),
    "score": lambda store, _: jobs.score_unscored_jobs(store),
    "patch": lambda store, _: jobs.merge_patches(store, store.read(APP_LOG)),
    "bulk-actions": lambda store, _: jobs.run_bulk_actions(store, store.read(APP_LOG)),
    "replay-requests": lambda store, _: replay.replay_requests(
        store, store.read(APP_LOG)
    ),
    "purge": lambda store, options: jobs.purge_jobs(
        store, options.status, options.below_score
    ),
    "refresh-registers": lambda store, _: sponsors.refresh_registers(
        store, store.read(SPONSOR_LINES)
    ),
    "match-sponsors": lambda store, _: sponsors.match_sponsors(store),
    "tailor": lambda store, _: resumes.tailor_shortlist(store),
    "shorten-links": lambda store, options: resumes.shorten_resume_links(
        store, options.base_address
    ),
    "load-clicks": _load_clicks,
    "track-stages": lambda store, _: stages.track_stages(store, store.read(APP_LOG)),
    "correct-events": lambda store, _: stages.correct_events(
        store, store.read(APP_LOG)
    ),
    "sync-inbox": lambda store, _: inbox.sync_inbox(store, store.read(MAIL_FETCHES)),
    "sync-inbox-learned": lambda store, _: mail_routing.sync_with_learned_classifier(
        store, store.read(MAIL_FETCHES)
    ),
    "review-inbox": lambda store, _: inbox.review_inbox(store, store.read(APP_LOG)),
    "approve-pending": lambda store, _: inbox.approve_pending(store),
    "upgrade-jobs": lambda store, _: stages.upgrade_jobs_and_events(
        store, datetime.now(UTC)
    ),
    "upgrade-inbox": lambda store, _: inbox.backfill_inbox_labels(store),
    "upgrade-chats": lambda store, _: chats.upgrade_conversations(store),
    "repair-chat-runs": lambda store, _: chats.repair_model_runs(store),
}
# Maps each stream name to its source table, its writer factory and any CLI options that it accepts.
STREAMS = {
    "listings": (FEED_RECORDS, live_listings.listing_writer),
    "stages": (APP_LOG, live_stages.stage_writer),
    "revisions": (JOBS, live_revisions.revision_writer),
    "clicks": (LINK_HITS, live_clicks.click_writer, "as_links_stood"),
    "daily-clicks": (LINK_HITS, live_clicks.daily_clicks_writer),
    "inbox": (MAIL_FETCHES, live_inbox.inbox_writer),
    "usage-events": (APP_LOG, live_logs.usage_event_writer, "set_aside_misordered"),
    "crawl-progress": (APP_LOG, live_logs.progress_writer),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hireloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the named queries")

    query_parser = subparsers.add_parser("query", help="run a named query")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    job_parser = subparsers.add_parser("job", help="run a batch job on a store")
    job_parser.add_argument("name", choices=BATCH_JOBS)
    job_parser.add_argument(
        "--country", default="united kingdom", help="discover: the country searched in"
    )
    job_parser.add_argument(
        "--city", action="append", default=[], help="discover: a wanted city"
    )
    job_parser.add_argument(
        "--block",
        action="append",
        default=[],
        help="discover: a word in unwanted employers' names",
    )
    job_parser.add_argument(
        "--source",
        action="append",
        help="discover: a board to take listings from (default: all)",
    )
    job_parser.add_argument(
        "--take-over",
        action="store_true",
        help="discover: cancel a run that was killed",
    )
    job_parser.add_argument("--status", help="purge: delete jobs with this status")
    job_parser.add_argument(
        "--below-score", type=float, help="purge: delete jobs scored below this"
    )
    job_parser.add_argument(
        "--base-address",
        default="",
        help="shorten-links: the public address of the short links",
    )

    stream_parser = subparsers.add_parser("stream", help="run a stream on a store")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running with a batch at this interval, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--batch-mb",
        type=int,
        default=16_384,
        help="read at most about so many megabytes per batch",
    )
    stream_parser.add_argument(
        "--set-aside-misordered",
        action="store_true",
        help="usage-events: keep late events apart",
    )
    for subparser in (job_parser, stream_parser):
        subparser.add_argument(
            "--as-links-stood",
            action="store_true",
            help="clicks: judge links as of each hit",
        )

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a table of a store, sorted and bucketed by its key"
    )
    compact_parser.add_argument("name", choices=tables(), metavar="TABLE")
    compact_parser.add_argument(
        "--buckets", type=int, help="their number (default: one per 128 MB)"
    )

    runs_parser = subparsers.add_parser(
        "runs", help="list a store's discovery runs, newest first"
    )
    runs_parser.add_argument("--limit", type=int, default=20)

    query_parser.add_argument(
        "--data",
        required=True,
        help="a folder of input tables or a store; it is only read",
    )
    job_parser.add_argument(
        "--data",
        help="the folder of input tables that a new store starts from; it is only read",
    )
    stream_parser.add_argument(
        "--data",
        required=True,
        help="the folder of input tables whose files are followed",
    )
    for subparser in (job_parser, stream_parser, compact_parser, runs_parser):
        subparser.add_argument(
            "--store", required=True, help="the folder that holds all changes"
        )
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _run_batch_job(options: argparse.Namespace) -> None:
    store = Store(build_session(), options.store, options.data)
    with short_lived_steps(store.spark):
        BATCH_JOBS[options.name](store, options)


def _run_stream(options: argparse.Namespace) -> None:
    table, make_writer, *option_names = STREAMS[options.name]
    store = Store(build_session(), options.store, options.data)
    stream_df = read_stream(
        store.spark,
        table,
        options.data,
        bytes_per_batch=options.batch_mb << 20,
        copies_in=store.root,
    )
    writer = make_writer(
        store, stream_df, **{name: getattr(options, name) for name in option_names}
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _compact_table(options: argparse.Namespace) -> None:
    Store(build_session(), options.store).compact(
        tables()[options.name], options.buckets
    )


def _show_recent_runs(options: argparse.Namespace) -> None:
    discovery.get_recent_runs(
        Store(build_session(), options.store), options.limit
    ).show(options.limit, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    handlers = {
        "list": _list_queries,
        "query": _run_query,
        "job": _run_batch_job,
        "stream": _run_stream,
        "compact": _compact_table,
        "runs": _show_recent_runs,
    }
    handlers[options.command](options)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)
    main()
