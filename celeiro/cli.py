"""The command line. It exits with 1 when a run or check fails, and with 2 on a bad request."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from celeiro.analytics import (
    climate,
    geography,
    harvests,
    prices,
    protection,
    seeds,
    suppliers,
    zoning,
)
from celeiro.analytics.gap_fill import weather_gap_fill
from celeiro.analytics.seasons import zoning_season_changes
from celeiro.errors import MissingFeedError, UnknownKeyError, summarise_error
from celeiro.lakehouse.catalog import Catalog
from celeiro.lakehouse.compaction import TARGET_FILE_BYTES, compact
from celeiro.lakehouse.integrity import check_integrity
from celeiro.lakehouse.manifest import check_lakehouse
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import FACTS
from celeiro.models.prices import price_forecast
from celeiro.models.scoreboard import model_scores
from celeiro.models.yields import crop_failure_model, yield_model
from celeiro.models.zones import climate_zones
from celeiro.operators.paging import FIRST_PAGE, Page
from celeiro.plans.cultivars import clean_cultivar_registry, correct_spellings
from celeiro.plans.dimensions import dim_crop, dim_municipality_backfill
from celeiro.plans.ingest import SOURCES, ingest
from celeiro.plans.landed import open_star
from celeiro.plans.run_report import SUCCESS, ingest_audit
from celeiro.plans.site_history import site_status_history
from celeiro.plans.tracking import track_crops
from celeiro.quality import matches, verdicts
from celeiro.quality.profile import cleaning_profile
from celeiro.reports import (
    application,
    dossier,
    estimates,
    listings,
    lookups,
    profiles,
    viability,
)
from celeiro.session import build_session
from celeiro.sources.crop_files import split_risk_by_crop
from celeiro.sources.feeds import Landing
from celeiro.streaming.feed_health import FEED_HEALTH_JOB
from celeiro.streaming.inbox import start_stream
from celeiro.streaming.price_board import PRICE_BOARD_JOB
from celeiro.streaming.rain import MONTHLY_RAIN_JOB
from celeiro.streaming.risks import RISK_LOAD_JOB

# Requests for one page or one key. Their options are the parameters of these functions.
REQUEST_HANDLERS = {
    "crop": lookups.get_crop,
    "municipality": lookups.get_municipality,
    "crops": listings.crops_page,
    "municipalities": listings.municipalities_page,
    "production": listings.production_page,
    "estimates": listings.estimates_page,
    "seed-fields": listings.seed_fields_page,
    "pesticides": listings.pesticides_page,
    "fertiliser-sites": listings.fertiliser_sites_page,
    "weather": listings.weather_page,
    "climate-risk": listings.climate_risk_page,
    "profile": profiles.profile_of,
    "dossier": dossier.dossier_of,
    "viability": viability.viability_of,
    "application-window": application.application_window_of,
    "estimate-audit": estimates.audit_of,
}
_INTEGER_OPTIONS = ("ano", "mes", "limit")

# Jobs over whole tables that only read.
JOBS = (
    profiles.municipal_profile,
    dossier.input_dossier,
    viability.economic_viability,
    application.application_window,
    estimates.estimate_audit,
    listings.export_weather_pages,
    ingest_audit,
    verdicts.enforce_contract,
    verdicts.contract_failures,
    cleaning_profile,
    clean_cultivar_registry,
    correct_spellings,
    matches.resolve_crop,
    matches.resolve_municipality_name,
    matches.municipality_name_suggestions,
    matches.risk_municipalities,
    zoning.planting_windows,
    zoning.seed_field_zoning_check,
    zoning.approx_zoning_coverage,
    zoning_season_changes,
    climate.dry_spells,
    climate.ten_day_climate,
    climate.seed_field_weather,
    harvests.crop_year_panel,
    harvests.weather_losses,
    harvests.ndvi_yield_correlation,
    harvests.production_rollup,
    harvests.top_producers,
    harvests.yield_trends,
    prices.price_spreads,
    prices.weekly_price_monitor,
    prices.price_outliers,
    prices.seed_harvest_value,
    prices.approx_price_quantiles,
    geography.attach_coordinates,
    geography.nearest_weather_source,
    geography.production_belts,
    seeds.cultivar_availability,
    seeds.seed_area_by_maintainer,
    seeds.saved_seed_share,
    suppliers.input_infrastructure,
    suppliers.supplier_groups,
    protection.pest_control_options,
    protection.pesticide_substitutes,
    protection.tolerated_herbicides,
    yield_model,
    crop_failure_model,
    price_forecast,
    model_scores,
    climate_zones,
)

# Jobs that bring a stored table or set of files up to date from a landing folder.
UPDATE_JOBS = (
    dim_crop,
    dim_municipality_backfill,
    site_status_history,
    split_risk_by_crop,
    weather_gap_fill,
)

STREAMING_JOBS = {
    job.name: job
    for job in (RISK_LOAD_JOB, MONTHLY_RAIN_JOB, PRICE_BOARD_JOB, FEED_HEALTH_JOB)
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("celeiro").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options) or 0
    except (UnknownKeyError, MissingFeedError, ValueError, AnalysisException) as error:
        print(f"celeiro: {summarise_error(error)}", file=sys.stderr)
        return 2


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build or refresh the star schema from a landing folder."""
    landing = Landing(spark, options.landing)
    lake = Lakehouse(spark, options.root)
    report = ingest(
        landing,
        lake,
        options.sources,
        options.strict,
        options.crops,
        reconcile=options.reconcile,
    )
    print(report.status_json())
    return int(report.status != SUCCESS)


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Inspect the fifteen stored tables and save the manifest."""
    manifest = check_lakehouse(Lakehouse(spark, options.root), options.manifest)
    manifest.to_frame(spark).show(truncate=False)
    return int(not manifest.passed)


def _integrity(spark: SparkSession, options: argparse.Namespace) -> int:
    """Find fact rows whose dimension row is missing, and keys that are stored twice."""
    report = check_integrity(Lakehouse(spark, options.root))
    report.summary.show(truncate=False)
    print(f"The findings are in {report.saved_in}")
    return int(not report.passed)


def _track(spark: SparkSession, options: argparse.Namespace) -> None:
    """Track further crops, adding their history to the stored facts."""
    counts = track_crops(
        Landing(spark, options.landing), Lakehouse(spark, options.root), options.crops
    )
    counts.filter("rows_after != rows_before").show(
        len(FACTS) * len(options.crops), truncate=False
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a fact's small files as few large ones."""
    fact = next(table for table in FACTS if table.name == options.fact)
    compact(Lakehouse(spark, options.root), fact, options.target_mib << 20).show(
        truncate=False
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the stored tables, binding the values to its ? markers."""
    _write_or_show(
        Catalog(Lakehouse(spark, options.root)).sql(options.statement, options.values),
        options.output,
    )


def _get(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print one page of a listing, or one key's report, as JSON lines."""
    arguments = {
        name: (
            Page(options.page, options.page_size)
            if name == "page"
            else getattr(options, name)
        )
        for name in _get_request_parameters(options.request)
    }
    answer = options.request(open_star(spark, options.folder), **arguments)
    for row in answer.collect() if isinstance(answer, DataFrame) else [answer]:
        print(json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, quality check, analysis or model over whole tables."""
    _write_or_show(
        _index_by_name(JOBS)[options.job](spark, options.folder), options.output
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extend a dimension, the site history, the per-crop risk files or the gap-filled weather."""
    _index_by_name(UPDATE_JOBS)[options.job](spark, options.landing, options.target)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in an inbox."""
    star = StoredStar(Lakehouse(spark, options.root), options.crops)
    start_stream(
        star, STREAMING_JOBS[options.job], options.inbox, every=options.every
    ).awaitTermination()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _index_by_name(jobs: Sequence[Callable]) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


def _get_request_parameters(request: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(request).parameters.items()
        if name != "star"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="celeiro", description="A lakehouse of Brazilian agricultural open data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *paths: str, jobs: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help=", ".join(jobs)
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    ingestion = command(_ingest, "landing", "root")
    ingestion.add_argument("--sources", nargs="+", choices=SOURCES, default=SOURCES)
    ingestion.add_argument(
        "--strict", action="store_true", help="fail a source on one bad row"
    )
    ingestion.add_argument(
        "--reconcile", action="store_true", help="tell what became of every raw row"
    )
    command(_track, "landing", "root").add_argument("crops", nargs="+")
    compaction = command(_compact, "root")
    compaction.add_argument(
        "fact", choices=[table.name for table in FACTS], metavar="fact"
    )
    compaction.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES >> 20)
    command(_integrity, "root")
    command(_check, "root").add_argument(
        "--manifest", help="where to save the JSON, instead of under the root"
    )
    _add_request_subparsers(command(_get))
    run = command(_run, "folder", jobs=list(_index_by_name(JOBS)))
    sql = command(_sql, "root", "statement")
    sql.add_argument("values", nargs="*")
    command(_update, "landing", "target", jobs=list(_index_by_name(UPDATE_JOBS)))
    stream = command(_stream, "inbox", "root", jobs=list(STREAMING_JOBS))
    stream.add_argument(
        "--every", help='keep polling at this interval, such as "5 minutes"'
    )
    for loader in (ingestion, stream):
        loader.add_argument(
            "--crops",
            nargs="+",
            default=(),
            help="crops to keep, besides those tracked so far",
        )
    for reader in (run, sql):
        reader.add_argument(
            "--output",
            help="a new Parquet folder for all rows; without it, the first rows are shown",
        )
    return parser


def _add_request_subparsers(parser: argparse.ArgumentParser) -> None:
    requests = parser.add_subparsers(required=True)
    for name, request in REQUEST_HANDLERS.items():
        subparser = requests.add_parser(name, description=request.__doc__)
        subparser.set_defaults(request=request)
        subparser.add_argument("folder", help="a lakehouse root or a landing folder")
        for option, parameter in _get_request_parameters(request).items():
            if option == "page":
                subparser.add_argument("--page", type=int, default=FIRST_PAGE.number)
                subparser.add_argument("--page-size", type=int, default=FIRST_PAGE.size)
            else:
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    type=int if option in _INTEGER_OPTIONS else str,
                    required=parameter.default is parameter.empty,
                )
