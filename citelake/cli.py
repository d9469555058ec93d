"""Run batch jobs, streaming jobs and built-in queries from a shell or spark-submit."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

import yaml
from pyspark.sql import DataFrame, SparkSession

from citelake import files, queries
from citelake.config import Config, load_config
from citelake.plans.analytics import (
    assign_topics_to_updates,
    get_model_folder,
    run_analytics,
    run_forecast,
    run_model_update,
)
from citelake.plans.answers import PublishedCorpus
from citelake.plans.curation import read_harvest, run_curation, run_linking, run_merge
from citelake.plans.ingestion import add_harvest, run_ingestion
from citelake.plans.rebuild import list_rebuild_zones, run_rebuild
from citelake.plans.refresh import run_refresh
from citelake.plans.search import (
    run_search_requests,
    autocomplete_requests,
    list_hits,
    run_indexing,
    run_upsert,
)
from citelake.schemas import SOURCES, TABLES
from citelake.session import build_session
from citelake.sources.commits import CommitLog
from citelake.sources.raw_zone import list_data_files, unused_folders, zone_stats
from citelake.sources.tables import load_tables, superseded_folders
from citelake.streaming.activity import start_activity
from citelake.streaming.curation import start_dedup
from citelake.streaming.ingestion import start_ingestion, start_progress
from citelake.streaming.search import start_index_updates


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command in the given Spark session, or a new one, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("citelake").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in sorted(available_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    config = load_config(options.config) if "config" in options else None
    spark = spark or build_session(
        f"citelake {options.command}", options.master, config and config.spark
    )
    return options.run(spark, config, options) or 0


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions whose only required parameters are ``spark`` and ``data_dir``."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            is_common_helper = function.__module__ == f"{queries.__name__}.common"
            if (
                required == ["spark", "data_dir"]
                and not name.startswith("_")
                and not is_common_helper
            ):
                queries_by_name[name] = function
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable,
        needs_config: bool = True,
        has_output: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if needs_config:
            subparser.add_argument(
                "--config", required=True, help="YAML file with folders and parameters"
            )
        if has_output:
            subparser.add_argument(
                "--output",
                help="new Parquet folder for all rows; without it the first are shown",
            )
        return subparser

    add_command("ingest", _ingest).add_argument(
        "--source", choices=SOURCES, help="run only this source"
    )
    add_command("curate", _curate)
    add_command("link", _link)
    for name, handler in {
        "append": _append,
        "merge": _merge,
        "refresh": _refresh,
    }.items():
        harvest_parser = add_command(name, handler)
        harvest_parser.add_argument("harvest", help="raw zone of the new harvest")
        harvest_parser.add_argument(
            "--name",
            help="lets a later delivery under this name replace the harvest's batches",
        )
    add_command("analyze", _analyze)
    add_command("assign", _assign, has_output=True).add_argument(
        "updates", help="Parquet table of work updates"
    )
    add_command("learn", _learn, has_output=True).add_argument(
        "updates", help="Parquet table of work updates"
    )
    add_command("forecast", _forecast).add_argument("year", type=int)
    add_command("index", _index)
    add_command("upsert", _upsert).add_argument(
        "updates", help="Parquet table of work updates"
    )
    for name, handler in {
        "search": _search,
        "hits": _hits,
        "suggest": _suggest,
        "rank": _rank,
    }.items():
        add_command(name, handler, has_output=True).add_argument(
            "requests", help="Parquet table of search requests"
        )
    add_command("explore", _explore, has_output=True).add_argument(
        "requests", help="Parquet table of graph requests"
    )
    for name, handler in {"similar": _similar, "recommend": _recommend}.items():
        recommendation_parser = add_command(name, handler, has_output=True)
        recommendation_parser.add_argument(
            "requests", help="Parquet table of request_id and work_id"
        )
        recommendation_parser.add_argument("--limit", type=int, default=20)
    add_command("browse", _browse, has_output=True).add_argument(
        "requests", help="Parquet table of topic requests"
    )
    add_command("work", _work, has_output=True).add_argument("work_id")
    community_parser = add_command("community", _community, has_output=True)
    community_parser.add_argument("community_id")
    community_parser.add_argument("--max-nodes", type=int, default=100)
    topics_parser = add_command("topics", _topics, has_output=True)
    topics_parser.add_argument(
        "topic_id",
        type=int,
        nargs="?",
        help="show this topic's papers instead of all topics",
    )
    topics_parser.add_argument("--page", type=int, default=1)
    topics_parser.add_argument("--page-size", type=int, default=20)
    add_command("rebuild", _rebuild)
    add_command("zone", _zone, has_output=True)
    add_command("unused", _unused)
    add_command("sql", _sql, has_output=True).add_argument("statement")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=("ingest", "progress", "dedup", "index", "activity")
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in whose subfolders the input tables arrive",
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="durable folder for this job's progress"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running, e.g. every "5 minutes"; by default stop when caught up',
    )
    query_parser = add_command("query", _query, needs_config=False, has_output=True)
    query_parser.add_argument(
        "name", choices=available_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="folder of tables")
    query_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="key=value",
        help="keyword arguments of the query",
    )
    return parser


def _ingest(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Ingest the harvested pages into the raw zone."""
    result = run_ingestion(spark, config, options.source)
    result.summary().show()
    result.failed_pages().show(truncate=False)
    return 1 if result.failures else 0


def _curate(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Build the curated works, authors, bylines, venues and citations from the raw zone."""
    _print_json(dataclasses.asdict(run_curation(spark, config)))


def _link(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Find duplicate works that can't be matched by DOI and write work_links."""
    _print_json(run_linking(spark, config))


def _append(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Append a new harvest to the raw zone for the next curation run."""
    add_harvest(
        spark,
        read_harvest(spark, options.harvest, config.sources),
        config.folders.raw,
        options.name,
    )


def _merge(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Merge a new harvest into the raw zone and all curated tables."""
    report = run_merge(
        spark,
        config,
        read_harvest(spark, options.harvest, config.sources),
        options.name,
    )
    _print_json({"works": report.changes, "tables": report.tables})


def _refresh(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Merge a new harvest, then refresh metrics, aggregates, topics and the search index."""
    report = run_refresh(
        spark,
        config,
        read_harvest(spark, options.harvest, config.sources),
        options.name,
    )
    tables = report.merge.tables | report.analytics
    _print_json(
        {"works": report.merge.changes, "tables": tables, "documents": report.documents}
    )


def _analyze(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Compute topics, influence, trends and dashboard aggregates."""
    _print_json(run_analytics(spark, config))


def _assign(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Assign topics to new and changed works using the saved model."""
    updates = _read_table(spark, "work_updates", options.updates)
    _write_or_show(assign_topics_to_updates(updates, config.folders.analytics), options)


def _learn(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Incrementally train the saved topic model on new and changed works."""
    updates = _read_table(spark, "work_updates", options.updates)
    _write_or_show(
        run_model_update(updates, config.folders.analytics, config.topics), options
    )


def _forecast(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Forecast a year's citations for all earlier papers, and report error metrics if actuals are available."""
    _print_json(run_forecast(spark, config, options.year))


def _index(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Build the search index, replacing any existing one."""
    _print_json({"documents": run_indexing(spark, config)})


def _upsert(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Apply work updates to the search index."""
    updates = _read_table(spark, "work_updates", options.updates)
    _print_json({"documents": run_upsert(spark, config, updates)})


def _search(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Run a table of search requests and return one row of hits and facets per request."""
    _write_or_show(
        run_search_requests(
            spark, config, _read_table(spark, "search_requests", options.requests)
        ),
        options,
    )


def _hits(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Run a table of search requests and return one row per hit with its text fields, authors and metrics."""
    _write_or_show(
        list_hits(
            spark, config, _read_table(spark, "search_requests", options.requests)
        ),
        options,
    )


def _suggest(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Autocomplete titles for a table of partial search queries."""
    _write_or_show(
        autocomplete_requests(
            spark, config, _read_table(spark, "search_requests", options.requests)
        ),
        options,
    )


def _rank(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Rank the published papers in each request's field and period by PageRank or citations."""
    requests = _read_table(spark, "search_requests", options.requests)
    _write_or_show(
        PublishedCorpus(spark, config.folders).rank_papers(requests), options
    )


def _explore(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Return each requested paper's citation neighbourhood and community, and list requests for unknown works."""
    corpus = PublishedCorpus(spark, config.folders)
    requests = _read_table(spark, "graph_requests", options.requests)
    _write_or_show(corpus.explore(requests), options)
    if not (unmatched_requests := corpus.unknown(requests)).isEmpty():
        print("Requests for unknown works:")
        unmatched_requests.show(truncate=False)


def _similar(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Find the papers most similar to each requested paper by abstract."""
    requests = _read_table(spark, "graph_requests", options.requests)
    _write_or_show(
        PublishedCorpus(spark, config.folders).similar(
            requests, options.limit, config.topics
        ),
        options,
    )


def _recommend(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> None:
    """Recommend papers from a table of reading histories with one row per work read."""
    histories = _read_table(spark, "reading_histories", options.requests)
    _write_or_show(
        PublishedCorpus(spark, config.folders).recommend(
            histories, options.limit, config.walks
        ),
        options,
    )


def _browse(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Return a page of the topic's papers for each topic request."""
    requests = _read_table(spark, "topic_requests", options.requests)
    _write_or_show(
        PublishedCorpus(spark, config.folders).topic_pages(requests), options
    )


def _work(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Show one published work with its metrics and links."""
    _write_or_show(
        PublishedCorpus(spark, config.folders).work(options.work_id), options
    )


def _community(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> None:
    """Show one community's most influential works and the citations among them."""
    _write_or_show(
        PublishedCorpus(spark, config.folders).community(
            options.community_id, options.max_nodes
        ),
        options,
    )


def _topics(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """List the published topics, or page through one topic's papers."""
    corpus = PublishedCorpus(spark, config.folders)
    if options.topic_id is None:
        _write_or_show(corpus.topic_catalog(), options)
    else:
        _write_or_show(
            corpus.topic_papers(options.topic_id, options.page, options.page_size),
            options,
        )


def _rebuild(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Run ingestion, curation, analytics and indexing from scratch."""
    report = run_rebuild(spark, config)
    _print_json(
        {
            "raw_folder": report.raw_folder,
            "tables": report.tables,
            "topics": report.topic_labels,
        }
    )
    report.years.orderBy("year").show(500)


def _zone(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Report the raw zone's files, storage size and ingest dates per provider."""
    _write_or_show(zone_stats(list_data_files(spark, config.folders.raw)), options)


def _unused(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """List the folders of superseded versions, which are safe to delete while no job is running."""
    commit_logs = [
        CommitLog(spark, folder)
        for job, (_, folder) in _get_stream_jobs(config).items()
        if job != "ingest"
    ]
    unused_commits = [
        folder for commit_log in commit_logs for folder in commit_log.unused_folders()
    ]
    versioned_roots = (
        config.folders.processed,
        config.folders.analytics,
        get_model_folder(config.folders.analytics),
    )
    superseded = [
        folder for root in versioned_roots for folder in superseded_folders(spark, root)
    ]
    for folder in (*superseded, *unused_commits, *list_rebuild_zones(spark, config)):
        print(folder)
    for (folder,) in unused_folders(spark, config.folders.raw).toLocalIterator():
        print(folder)


def _sql(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Run Spark SQL over the published tables."""
    load_tables(spark, config.folders.processed, config.folders.analytics)
    _write_or_show(spark.sql(options.statement), options)


def _stream(spark: SparkSession, config: Config, options: argparse.Namespace) -> None:
    """Process the files that have arrived in a landing folder since the last run."""
    start_job, output_folder = _get_stream_jobs(config)[options.job]
    job_kwargs = (
        {} if options.job in ("index", "activity") else {"sources": config.sources}
    )
    start_job(
        spark,
        options.landing,
        output_folder,
        options.checkpoint,
        interval=options.interval,
        **job_kwargs,
    ).awaitTermination()


def _query(spark: SparkSession, config: None, options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables."""
    pairs = (parameter.partition("=") for parameter in options.parameters)
    query_kwargs = {key: yaml.safe_load(value) for key, _, value in pairs}
    _write_or_show(
        available_queries()[options.name](spark, options.data_dir, **query_kwargs),
        options,
    )


def _get_stream_jobs(config: Config) -> dict[str, tuple[Callable, str]]:
    """Map each streaming job's name to its start function and output folder."""
    return {
        "ingest": (start_ingestion, config.folders.raw),
        "progress": (
            start_progress,
            files.join(config.folders.analytics, "ingest_progress"),
        ),
        "dedup": (start_dedup, files.join(config.folders.processed, "current_works")),
        "index": (start_index_updates, config.index_folder),
        "activity": (
            start_activity,
            files.join(config.folders.analytics, "field_activity"),
        ),
    }


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(path)


def _print_json(values: dict) -> None:
    print(json.dumps(values, indent=2))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        (df.orderBy("rank") if "rank" in df.columns else df).show(truncate=50)
