"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from blotter import __version__
from blotter.jobs.courts import (
    finalize_court_chunks,
    merge_court_load,
    refresh_court_records,
)
from blotter.jobs.daily import run_daily_update
from blotter.jobs.downloads import merge_download
from blotter.jobs.homicides import import_saved_pages, update_homicide_totals
from blotter.jobs.imports import import_table
from blotter.jobs.maps import export_map_layers, export_vector_tiles
from blotter.jobs.outputs import Outputs
from blotter.jobs.street_update import apply_street_update
from blotter.jobs.streets import merge_centerlines, published_maps
from blotter.plans.courts import CHUNKS
from blotter.plans.downloads import raw_values
from blotter.plans.quality import DataQualityError
from blotter.queries import catalog
from blotter.schemas import RAW_JSON
from blotter.session import start_session
from blotter.sources.landed import READERS, STREET_TABLES
from blotter.sources.tables import Sources, read_table
from blotter.storage.scratch import scratch_scope
from blotter.streaming import courts, homicides, victims

log = logging.getLogger(__name__)

STREAMS = (
    "victims",
    "daily-counts",
    "block-bursts",
    "lookup-queue",
    "court-flags",
    "homicides",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a data quality check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(
        logging.DEBUG if options.debug else logging.INFO
    )
    spark = start_session(options.master)
    try:
        with scratch_scope(spark):
            options.command(spark, options)
    except DataQualityError as error:
        log.error("Stopped before publishing: %s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="blotter", description="Publish shooting and homicide data."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        require_sources: bool = True,
        require_output: bool = True,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--sources", required=require_sources, help="folder with the source tables"
        )
        subparser.add_argument(
            "--output", required=require_output, help="folder to publish to"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--debug", action="store_true", help="log every stored step"
        )
        return subparser.add_argument

    flag_kwargs = {"action": "store_true"}
    add_argument = add_command("daily-update", _run_daily_update)
    add_argument(
        "--homicides-only", help="refresh only the homicide totals", **flag_kwargs
    )
    add_argument("--shootings-only", help="refresh only the victims", **flag_kwargs)
    add_argument(
        "--ignore-checks", help="skip the null key and row drift checks", **flag_kwargs
    )
    add_argument(
        "--force", help="accept homicide totals that fall within a year", **flag_kwargs
    )
    add_argument("--strict", help="also stop on an invalid victim", **flag_kwargs)
    add_argument(
        "--partitioned",
        help="start an archive with folders of feature lines per year",
        **flag_kwargs,
    )

    add_command("map-layers", _run_map_layers)
    add_command("vector-tiles", _run_vector_tiles)
    add_command("street-update", _run_street_update)

    add_argument = add_command("court-refresh", _run_court_refresh)
    add_argument(
        "--run",
        default=date.today().strftime("%G-W%V"),
        help="name to resume under (this week)",
    )
    add_argument(
        "--chunks", type=int, default=CHUNKS, help="number of chunks (%(default)s)"
    )
    add_argument("--chunk", type=int, help="do only this chunk, counted from 0")
    add_argument(
        "--no-combine",
        help="leave combining the chunks to court-finalize",
        **flag_kwargs,
    )
    add_argument(
        "--sample", type=int, help="make a trial with this many random incidents"
    )
    add_argument("--dry-run", help="count the records but write nothing", **flag_kwargs)

    add_argument = add_command(
        "court-finalize", _run_court_finalize, require_sources=False
    )
    add_argument(
        "chunk_folder", help="folder with one JSON array per chunk, or of a court run"
    )
    add_argument("--dry-run", help="count the records but write nothing", **flag_kwargs)

    add_argument = add_command("import", _run_import, require_output=False)
    add_argument("table", choices=[*READERS, *STREET_TABLES])
    add_argument(
        "path",
        help="GeoJSON, JSON or CSV file, or folder of those, shapefiles or saved pages",
    )

    add_argument = add_command("import-pages", _run_import_pages)
    add_argument("path", help="folder of saved statistics pages")
    add_argument(
        "--force", help="accept homicide totals that fall within a year", **flag_kwargs
    )

    add_argument = add_command("merge", _merge)
    add_argument("table", choices=["victims", "centerlines", "dockets"])

    add_argument = add_command("stream", _run_stream)
    add_argument("name", choices=STREAMS)
    add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of new files per source table",
    )

    add_argument = add_command("query", _run_query, require_output=False)
    add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def _get_sources_and_outputs(
    spark: SparkSession, options: Namespace
) -> tuple[Sources, Outputs]:
    return Sources(spark, options.sources), Outputs(spark, options.output)


def _run_daily_update(spark: SparkSession, options: Namespace) -> None:
    """Refresh the homicide totals, the victims and the freshness record."""
    run_daily_update(
        Sources(spark, options.sources),
        Outputs(spark, options.output, options.partitioned),
        homicides_only=options.homicides_only,
        shootings_only=options.shootings_only,
        ignore_checks=options.ignore_checks,
        force=options.force,
        strict=options.strict,
    )


def _run_map_layers(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the street blocks and publish the eight GeoJSON map layers."""
    export_map_layers(*_get_sources_and_outputs(spark, options))


def _run_vector_tiles(spark: SparkSession, options: Namespace) -> None:
    """Publish victims, streets and boundaries as vector tiles."""
    log.info(
        "Wrote %d tiles",
        export_vector_tiles(*_get_sources_and_outputs(spark, options)).count(),
    )


def _run_street_update(spark: SparkSession, options: Namespace) -> None:
    """Merge street deliveries, and republish the street layer and the victims' blocks."""
    apply_street_update(*_get_sources_and_outputs(spark, options))


def _run_court_refresh(spark: SparkSession, options: Namespace) -> None:
    """Gather the court records of every published incident, in chunks."""
    records_df = refresh_court_records(
        read_table(spark, options.sources, "court_records", f"{RAW_JSON} string"),
        Outputs(spark, options.output),
        options.run,
        chunks=options.chunks,
        only_chunk=options.chunk,
        sample=options.sample,
        dry_run=options.dry_run,
        combine=not options.no_combine,
    )
    log.info("Found %d court records", records_df.count())


def _run_court_finalize(spark: SparkSession, options: Namespace) -> None:
    """Combine separately written chunk files into the court dataset."""
    outputs = Outputs(spark, options.output)
    records_df = finalize_court_chunks(options.chunk_folder, outputs, options.dry_run)
    log.info("Combined %d court records", records_df.count())


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Convert landed files into a source table that does not exist yet."""
    import_table(spark, options.table, options.path, options.sources)


def _run_import_pages(spark: SparkSession, options: Namespace) -> None:
    """Store newly saved statistics pages, and update the homicide history from them."""
    sources, outputs = _get_sources_and_outputs(spark, options)
    import_saved_pages(options.path, outputs)
    sources = sources.replacing(stats_pages=outputs.saved_pages.read())
    update_homicide_totals(sources, outputs, options.force)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the sources into the stored victims, centerlines or dockets."""
    sources, outputs = _get_sources_and_outputs(spark, options)
    match options.table:
        case "victims":
            merge_download(raw_values(sources["raw_victims"]), outputs)
        case "centerlines":
            merge_centerlines(sources, outputs)
        case "dockets":
            merge_court_load(sources["court_records"], outputs)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that have landed since the last call."""
    sources, outputs = _get_sources_and_outputs(spark, options)
    victims_path = f"{options.inbox}/raw_victims"
    match options.name:
        case "victims":
            victims.stream_enriched_victims(
                victims_path, published_maps(sources, outputs), outputs
            )
        case "daily-counts":
            victims.stream_daily_counts(victims_path, outputs)
        case "block-bursts":
            victims.stream_block_bursts(
                victims_path, published_maps(sources, outputs), outputs
            )
        case "lookup-queue":
            courts.stream_lookup_queue(victims_path, outputs)
        case "court-flags":
            courts.stream_court_flags(
                victims_path, f"{options.inbox}/court_records", outputs
            )
        case "homicides":
            pages_path = f"{options.inbox}/stats_pages"
            homicides.stream_homicide_totals(
                pages_path, sources["daily_totals"], outputs
            )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Show the start of a ready-made query, or write all of it as Parquet to a new folder."""
    result_df = catalog()[options.name](spark, options.sources)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
